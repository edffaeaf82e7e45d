"""Operators that prepare a text corpus for training a language model.

Each accepts any DataFrame and the names of the columns to use. Operators that add columns preserve every input row and
overwrite existing columns with the same names. Text is never truncated, and empty input produces empty output.
Nothing else in the library depends on this package.
"""
