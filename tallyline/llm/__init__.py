"""Operators that clean, score, mix and encode text collections for training language models."""
