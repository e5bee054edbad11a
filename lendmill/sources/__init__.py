"""Readers and writers for delivered files, datasets, keyed tables and message logs."""
