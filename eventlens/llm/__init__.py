"""Operators that turn a crawled corpus into training data for language models.

Each module holds one operator as a function from DataFrames to a DataFrame;
``queries`` applies them to a folder of tables. Nothing else in the library
depends on this package.
"""
