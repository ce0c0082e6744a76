"""Readers and writers for data lake directories and tables."""
