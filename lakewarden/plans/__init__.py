"""End-to-end jobs over the landed source tables, and analytics on the lake tables."""
