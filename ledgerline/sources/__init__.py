"""Reading stored tables and publishing job outputs."""
