"""Transformations by subject; each is a function of DataFrames returning a DataFrame."""
