"""sources of tablelens."""
