"""Operators that prepare text corpora for language model training, and their jobs.

Each module holds one operator that works on any DataFrame with the named columns;
``jobs`` applies them to the tables of a folder. Text is handled as UTF-8 bytes in Arrow
batches: tasks work on blocks of about a megabyte with NumPy, and everything that crosses
documents (counts, joins, sorting) is left to Spark.
"""
