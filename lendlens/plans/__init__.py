"""Batch jobs that apply the operators to the lender's tables, with one package per subject area.

A ``.sql`` file next to a job is its reference implementation in plain DuckDB SQL. The tests check that the results match.
"""
