"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and the table-level
job of ``(spark, tables_dir)`` that applies it.  The rest of the library does
not import this subpackage.
"""
