"""Reading incident tables and raw extracts; writing exports."""
