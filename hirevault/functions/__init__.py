"""Spark SQL expression builders for use in ``selectExpr``, ``where``, ``expr`` and plain SQL."""
