"""Reference definitions, in DuckDB's dialect, of the queries that can be expressed in plain SQL."""

from pathlib import Path

DUPLICATE_DOCUMENTS_SQL = (
    Path(__file__).with_name("duplicate_documents.sql").read_text(encoding="utf-8")
)
DUPLICATE_VECTORS_SQL = (
    Path(__file__).with_name("duplicate_vectors.sql").read_text(encoding="utf-8")
)
SOURCE_DIVERGENCE_SQL = (
    Path(__file__).with_name("source_divergence.sql").read_text(encoding="utf-8")
)
