"""Data sources and sinks: the landing folder, table exports and the warehouse."""
