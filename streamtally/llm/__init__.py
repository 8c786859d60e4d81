"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator preserves its input columns and appends its own. An
input column with the same name as an output column is overwritten.
"""
