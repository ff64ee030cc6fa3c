"""Corpus preparation for language-model training: language identification, exact and
near-duplicate removal, source mixing, tokenisation, scoring, search and licence scans.

Every operator takes and returns DataFrames; ``queries`` applies each to a table folder.
Nothing outside this package depends on it.
"""
