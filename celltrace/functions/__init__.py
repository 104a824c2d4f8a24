"""Column expressions: strict parsing, JSON codecs, clock texts and coordinates."""
