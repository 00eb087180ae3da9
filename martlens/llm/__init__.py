"""Operators that prepare text for training language models.

Deduplication, decontamination, filtering, sharding and tokenisation of
document tables. Every operator takes a DataFrame and column names and returns
a DataFrame; :mod:`martlens.llm.jobs` applies each one to a folder of tables.
"""
