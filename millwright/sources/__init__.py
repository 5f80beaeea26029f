"""I/O for stored feeds, source CSV files, partitioned tables and scratch storage."""
