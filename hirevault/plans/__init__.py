"""Jobs that modify the warehouse: loads, backfills and repairs. All are safe to rerun."""
