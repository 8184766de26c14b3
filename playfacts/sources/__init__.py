"""Readers for the raw inputs: the event log, uploaded CSV lines, refresh runs."""
