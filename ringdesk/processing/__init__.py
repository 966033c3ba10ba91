"""Transformations that build the processed call table from the raw call and activity logs."""
