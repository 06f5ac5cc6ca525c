"""Data products: each function maps input DataFrames to one result DataFrame."""
