"""Readers and writers for input tables, topics, lake zones and the warehouse."""
