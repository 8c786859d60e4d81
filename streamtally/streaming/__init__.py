"""Producers and consumers: long-running jobs that write to and read from topics."""
