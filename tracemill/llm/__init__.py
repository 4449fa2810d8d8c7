"""Operators that prepare a text corpus for training a language model.

They identify languages, deduplicate, score, tokenize, pack and store documents, format conversations and search
embeddings. ``queries`` applies each to its input table. The rest of the library does not depend on this package.
"""
