"""End-to-end jobs over the raw tables and the store."""
