"""Readers for landed files, and readers and writers for the store."""
