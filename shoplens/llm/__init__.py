"""Operators that prepare text, chat and vector tables as training data for language models."""
