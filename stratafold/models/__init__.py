"""Warehouse table models: definitions, transformations from the raw tables, and load logic."""
