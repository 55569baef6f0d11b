"""Column-level helpers: names, times, JSON-safe values, text normalisation."""
