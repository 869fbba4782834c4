"""plans of tablelens."""
