"""Readers for the raw extracts, the landed API pages and the paged API itself."""
