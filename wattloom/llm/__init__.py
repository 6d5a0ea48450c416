"""Operators that prepare a text corpus for training language models. The rest of the library does not depend on them.

Operators that add columns overwrite any input column of the same name and preserve all others.
"""
