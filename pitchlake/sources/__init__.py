"""Readers of the raw feed and the stored tables, the raw landing writer and table sinks."""
