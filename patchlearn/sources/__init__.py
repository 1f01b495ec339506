"""Readers and cleaners for the delivered tables."""
