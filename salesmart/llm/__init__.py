"""Operators for preparing text and vector corpora for training language models."""
