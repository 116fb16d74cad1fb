"""Table-level operators of the sync flows, each a DataFrame -> DataFrame function."""
