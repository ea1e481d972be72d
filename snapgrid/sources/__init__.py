"""Reading source tables and extracts; the warehouse store."""
