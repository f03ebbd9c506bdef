"""Readers: declared-schema tables, text files, raw line parsers, topics."""
