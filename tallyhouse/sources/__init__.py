"""Readers for the formats in which statistics are delivered."""
