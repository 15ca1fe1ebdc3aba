"""Operators that turn a corpus of raw documents into clean, encoded training data."""
