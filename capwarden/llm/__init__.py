"""Operators for preparing language-model training data: mixing, fingerprints, scans, search, encoding."""
