"""I/O layer: the versioned store, load files and scratch tables."""
