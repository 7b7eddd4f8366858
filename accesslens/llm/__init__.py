"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator with a general interface (DataFrames in,
DataFrames out) and a thin query function of ``(spark, tables_dir)`` that runs
it over a whole stored table. Shared helpers: ``words`` hashes words and word
windows over Arrow buffers, ``staging`` writes intermediate tables to the
cluster's shared folder.
"""
