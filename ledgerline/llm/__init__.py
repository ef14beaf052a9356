"""Preparing text corpora for training: filtering, deduplication, tokens, sharding.

Every operator takes and returns DataFrames. Nothing else in the library
imports this subpackage.
"""
