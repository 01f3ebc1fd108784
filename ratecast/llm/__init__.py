"""Operators for preparing training data for language models: archives, tokens, copies, languages, secrets, leaks."""
