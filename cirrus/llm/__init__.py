"""Operators for preparing language-model training data.

Each module holds one operator with its own general interface; ``queries``
applies them with production parameters to the tables of a data folder.
Nothing else in the library depends on this subpackage.
"""
