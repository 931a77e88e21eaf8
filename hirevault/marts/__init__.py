"""Presentation layer for analysts: the three salary marts and denormalized views of the vault."""
