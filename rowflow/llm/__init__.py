"""Preparing text corpora for language-model training: near-duplicate and
substring removal, classifiers, mixing, packing, token files and vector search.

Every operator takes DataFrames and returns DataFrames. ``jobs`` applies them
to a folder of Parquet tables.
"""
