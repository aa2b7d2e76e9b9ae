"""Operators that prepare large text corpora for training language models.

Each module holds one operator with its general interface, and thin
``run_<name>(spark, tables_dir)`` jobs over the stored ``documents`` table.
Operators read only the columns they name, so other columns of a table, also
ones named like a result column, do not disturb them.
"""
