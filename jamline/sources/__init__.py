"""Readers and writers for input tables, CSV files, LIBSVM training data, temporary tables and versioned tables."""
