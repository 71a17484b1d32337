"""Readers and writers: fixed-schema table reads, topic folders, destination tables."""
