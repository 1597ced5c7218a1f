"""Preparing text corpora for language-model training: URL rules, duplicates,
quality, toxicity, secrets, benchmark leaks, archives, tokens and model scores."""
