"""Readers and writers. Paths and connection settings are always arguments."""
