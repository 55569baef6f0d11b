"""Structured Streaming jobs for the alert stream and landed syslog files."""
