"""Operators that turn a corpus of documents into training data for language models.

A *document* is a row with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Null text is treated as empty, and long text is never truncated.
- Every row gets a result, even if its doc_id is null or duplicated. Rows with the same doc_id and
  text get the same result.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
- Empty input yields an empty result with the usual schema.

Nothing else in Reelwood imports this package. It requires tokenizers, xxhash and zstandard on executors.
"""
