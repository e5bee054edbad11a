"""Batch, streaming and machine-learning jobs on Spark for a consumer lender's data."""

__version__ = "0.1.0"
