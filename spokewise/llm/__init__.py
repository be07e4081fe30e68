"""Operators that prepare text corpora for training language models.

Each module implements one operator as a DataFrame transformation, and `queries` applies them to
the tables in a data directory. Nothing else in the library imports this package.

Unless documented otherwise, an operator preserves all input rows and columns, including duplicate
rows. Output columns overwrite input columns of the same name, and empty input yields empty output.
"""
