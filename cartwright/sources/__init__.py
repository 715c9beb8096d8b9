"""Readers for the raw feeds, and writers for output directories, tables and text files."""
