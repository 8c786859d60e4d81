"""Readers and writers for stored tables, source files, topics and output tables."""
