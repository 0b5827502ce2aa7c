"""Operators that turn a raw text corpus into training data for language models.

Each module holds one operator with a general interface; ``queries`` applies
the operators to stored tables and reduces their outputs to report columns.
"""
