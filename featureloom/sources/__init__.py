"""Storage I/O for input tables, stores, topics and exports."""
