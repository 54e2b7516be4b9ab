"""End-to-end jobs composed from the sources, operators and sinks."""
