"""Preparation of language-model training data from document tables.

Each module holds one operation on DataFrames; :mod:`vigie.llm.jobs` applies
them to a folder of tables. Nothing else in the library imports this package.
"""
