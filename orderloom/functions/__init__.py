"""Scalar (row-level) column expressions."""
