"""Operators that prepare text and web pages as language-model training data.

Each module holds one operator: a general function over DataFrames, and a
short job function of (spark, data folder) that applies it to a whole table.
"""
