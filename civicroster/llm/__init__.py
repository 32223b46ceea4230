"""Operators that prepare a text corpus for training language models.

The package is optional: nothing else in the library imports it.
"""
