"""functions of tablelens."""
