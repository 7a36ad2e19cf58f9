"""Spark SQL expressions for the row-level rules shared by all operators."""
