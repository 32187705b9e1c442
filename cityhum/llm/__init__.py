"""Operators that turn raw pages, documents and embeddings into training data for language models.

Nothing else in the library depends on this subpackage. Its operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the normal output schema.
- Duplicate rows count as separate documents, unless an operator states otherwise.
- Operators that return full rows pass extra columns through, overwriting any that share an output column's name.
  All other operators ignore extra columns, regardless of their names.
"""
