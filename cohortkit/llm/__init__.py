"""Operators for preparing language-model training data, and the jobs built from them.

Each module holds one operator with a general interface; ``jobs`` applies them to whole tables.
Nothing else in the library depends on this sub-package.
"""
