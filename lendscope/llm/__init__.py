"""Operators that prepare text for language-model training.

Each module holds one operator with a general interface; :mod:`queries` applies
them to whole tables. Nothing outside this package imports it.
"""
