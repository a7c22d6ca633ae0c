"""I/O for input directories, archives, the store partitioned by year and month, and site snapshots."""
