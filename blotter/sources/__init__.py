"""Table schemas, readers, writers and CSV line parsing."""
