"""Text preprocessing for LLM training: scoring, deduplication, secret scanning, tokenization and sequence packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. They share
these conventions, and each operator's docstring explains how they affect its result:

* Null text is treated as an empty string, and text is never truncated.
* ``doc_id`` may be null or duplicated. Rows are identified by their id and text (``corpus.row_key``).
* Operators read only the columns they require, so extra columns cannot cause name collisions.
* Empty input produces an empty result with the usual schema.

Intermediate results are materialized under ``spark.checkpoint.dir``, so losing an executor reruns only its tasks.
"""
