"""Preparing text corpora for language-model training: filtering, de-duplication, tokens and packing.

Each operator takes and returns DataFrames; ``queries`` holds the named jobs over a folder of tables.
"""
