"""Naive pure-Python reference implementations that compute the expected output of each job.

This package neither imports the library nor shares its algorithms: name matching scores all pairs,
HTML is parsed with ``html.parser``, and arithmetic expressions are parsed with ``ast``.
"""
