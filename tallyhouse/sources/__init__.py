"""Data sources and sinks: raw inputs and published tables."""
