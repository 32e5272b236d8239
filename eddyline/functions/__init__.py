"""Scalar and row-generating functions built from Spark's native expressions."""
