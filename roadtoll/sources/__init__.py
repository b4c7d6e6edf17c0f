"""Readers and writers for the crash extracts and job outputs."""
