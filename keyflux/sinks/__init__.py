"""Outputs: tables and labelled folders, chunked writes, topics, key-value hashes."""
