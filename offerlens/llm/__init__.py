"""Preparation of large text collections for training language models."""
