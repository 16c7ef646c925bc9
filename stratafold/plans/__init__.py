"""Load plans: entry points that update multiple tables and can resume after an interruption."""
