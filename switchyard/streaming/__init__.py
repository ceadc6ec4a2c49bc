"""Incremental cleaning of call-log files as they land."""
