"""Reusable DataFrame transformations for the loads, checks and reports."""
