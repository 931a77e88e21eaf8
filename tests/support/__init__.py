"""Shared test data builders, assertion helpers and a row-by-row reference model of the vault."""
