"""Operators that turn a text corpus into training data. Nothing else in the library depends on this package."""
