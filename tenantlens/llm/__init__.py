"""Training-data operators for text corpora: language, quality, duplicates, leaks, tokens.

Nothing else in the library imports this subpackage.
"""
