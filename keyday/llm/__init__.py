"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame functions; the modules share only ``common``. Nothing
outside this package imports it.
"""
