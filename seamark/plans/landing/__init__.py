"""Landing jobs for downloaded CSV files: daily file selection, header validation and parsing into tables."""
