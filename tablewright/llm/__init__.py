"""Corpus preparation for LLM training: filtering, deduplication, scoring, web archive I/O and tokenization.

The operators accept any DataFrame; :mod:`tablewright.llm.queries` applies them to the tables in a data directory.
Nothing else in the library depends on this subpackage.
"""
