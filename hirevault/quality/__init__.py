"""Data quality checks for staged data before a load and for the vault after it."""
