"""A job-market warehouse on Spark that loads search pages into a Data Vault and builds marts."""

__version__ = "0.1.0"
