"""Data sources and sinks: the message log, input directories and lake tables."""
