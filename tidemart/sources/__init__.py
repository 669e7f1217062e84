"""Readers for source tables, landed topics and the change topic."""
