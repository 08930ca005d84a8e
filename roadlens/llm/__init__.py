"""Operators for preparing and scoring text, embedding and chat corpora.

Every operator takes and returns Spark DataFrames. Nothing outside this subpackage
depends on it.
"""
