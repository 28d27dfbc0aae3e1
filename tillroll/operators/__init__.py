"""Transformations from DataFrames of invoice lines to reports."""
