"""Operators that turn raw text, pages and chats into training data.

Nothing else in the library imports this subpackage. Each operator is a plain
function over DataFrames; the function named after a table in each module
applies the operator to that whole table with production settings.
"""
