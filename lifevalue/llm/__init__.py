"""Preparing text for language-model training, on Spark.

Each module holds one operation on a table of documents, conversations or
embeddings: ``packing``, ``context_tree``, ``language``, ``mixing``,
``near_duplicates``, ``chat``, ``quality``, ``neighbours``, ``rules`` and
``secret_scan``.  ``queries`` applies them to whole table folders.
"""
