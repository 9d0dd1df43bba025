"""Factory fixture for small document DataFrames."""

from __future__ import annotations

import pytest

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "fingerprint",
    "bucket",
    "pool",
    "row",
    "hash",
    "copies",
    "score",
    "size",
    "a.b",
)


@pytest.fixture(scope="session")
def documents(frame):
    """``documents(texts, ids)`` creates a DataFrame that includes the conflicting columns.

    IDs are sequential unless provided.
    """

    def make_documents(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        extra_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
        rows = [
            (doc_id, text, *CONFLICTING_COLUMNS)
            for doc_id, text in zip(ids, texts, strict=True)
        ]
        return frame(rows, f"doc_id long, text string, {extra_ddl}")

    return make_documents
