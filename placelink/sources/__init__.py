"""Table readers and writers: snapshots, versioned tables, logs, archives."""
