"""Operators that prepare web and document text for training language models."""
