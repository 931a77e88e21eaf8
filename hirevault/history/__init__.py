"""Rebuild history that the vault overwrites, using retained staging snapshots.

Rows are reduced to one per key and run, or key and day, before any window or array aggregation.
This bounds a task's data per key by the number of runs or days, even for skewed keys.
"""
