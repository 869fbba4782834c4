"""streaming of tablelens."""
