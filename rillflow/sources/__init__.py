"""Sources: line and CSV files, topic records, and a user-written partitioned stream source."""
