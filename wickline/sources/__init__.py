"""Readers and writers for input tables, provider payloads, CSV trees, databases and job-maintained tables."""
