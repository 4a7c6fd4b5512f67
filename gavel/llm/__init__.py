"""Operators for preparing text corpora: deduplication, filtering, search, encoding and packing.

Every module holds one operator with its own general interface and one
``*_report`` function of ``(spark, folder)`` that applies the operator to the
whole table it is meant for.
"""
