"""Readers for landed files and lake tables."""
