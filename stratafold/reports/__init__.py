"""Analytical reports on the models. Each takes input DataFrames, stored or computed on the fly."""
