"""Spark SQL expression builders. They take and return SQL strings, so calls can be nested."""
