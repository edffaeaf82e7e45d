"""Readers and writers for landed API pages, CSV text, directories of named files, and the store."""
