"""Text preprocessing for language model training: cleaning, deduplication, mixing and packing.

Document operators read the ``doc_id`` and ``text`` columns; vector operators read ``vec_id`` and
``embedding``. Spark handles partitioning and shuffling, and each task processes Arrow batches of
bounded size. The rest of the library does not depend on this package.
"""
