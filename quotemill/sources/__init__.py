"""Data sources and sinks: input folders, provider feeds, staged CSV files and the warehouse."""
