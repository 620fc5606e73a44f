"""Maintenance jobs that repair or rewrite historical warehouse data."""
