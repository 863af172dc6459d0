"""Readers and cleaners of the raw inputs, and the table sinks."""
