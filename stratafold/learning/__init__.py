"""ML models trained on warehouse history, using Spark SQL for features and MLlib for fitting."""
