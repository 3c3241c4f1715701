"""Preparation of training text for language models: scoring, filtering, de-duplication, mixing and output."""
