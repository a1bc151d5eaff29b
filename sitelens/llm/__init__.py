"""Operators that prepare text and embeddings for training language models.

Each module holds one operator with its own interface and the query that applies
it to a folder of tables; ``storage`` and ``components`` hold what they share.
"""
