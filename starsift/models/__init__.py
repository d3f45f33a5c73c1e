"""Sentiment and language models that plug into the scoring and cleaning operators."""
