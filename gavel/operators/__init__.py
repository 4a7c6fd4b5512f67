"""Operators: pure functions from DataFrames to DataFrames.

They never read the wall clock and never collect; every run parameter is
an argument.  Each module's ``*_SQL`` constants state the same results in
DuckDB SQL over the raw tables and serve as test oracles.
"""
