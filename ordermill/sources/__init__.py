"""Sources and sinks: the landing directory, its CSV files, stored tables and scratch space."""
