"""Parse raw search pages into staging rows and report on the ingested data."""
