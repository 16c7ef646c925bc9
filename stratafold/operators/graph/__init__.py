"""Property graphs as vertex and edge DataFrames, with algorithms built on joins and aggregations."""
