"""Text preprocessing for LLMs: filtering, deduplication, redaction, tokenization and search.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Unless its docstring says otherwise:

- Null text is treated as empty, and every text is processed in full. Task memory scales with the
  longest text, not with the number of texts.
- Rows with the same ``doc_id`` and ``text`` are one document and get one result. Rows that share
  only the id are separate documents. Where the smallest id takes precedence, null ids sort last.
- Other columns pass through unchanged, except that a column with the same name as an output column
  is overwritten.
- Empty input produces an empty DataFrame with the usual output schema.
"""
