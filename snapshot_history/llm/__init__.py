"""Operators for preparing language-model training data.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them with production parameters to a folder of tables.
Nothing else in the library imports this package.
"""
