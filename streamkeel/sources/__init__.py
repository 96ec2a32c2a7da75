"""Readers: the project tables, text and CSV landing folders, and message-broker topics."""
