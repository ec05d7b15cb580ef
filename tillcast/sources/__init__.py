"""Readers and writers for input tables, CSV interchange files, uploads, API responses and persisted state."""
