"""Column expressions: distances, report text, UTC time parts and key routing."""
