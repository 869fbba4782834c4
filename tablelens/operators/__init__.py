"""operators of tablelens."""
