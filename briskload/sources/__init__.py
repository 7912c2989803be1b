"""Table readers and writers: source tables, the raw archive, CSV exports and versioned tables."""
