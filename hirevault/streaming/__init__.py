"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

These jobs must not drop late rows, so they cannot use watermarks to bound a state store. Instead,
they keep state in warehouse tables and merge each micro-batch into them with batch joins.
"""
