"""Small tables of documents, odd rows among them."""

from __future__ import annotations

import os

import pytest

# Made-up texts: nulls, empty ones, copies, clashing white space and a very long one.
ODD_TEXTS = [
    None,
    "",
    "   ",
    "Over the hill, and far away the old mill stands.",
    "Over the hill, and far away the old mill stands.",
    "over the hill and far away the old mill stands",
    "Grüße  aus\n\nKöln \t an ALLE Übrigen!",
    "word " * 30_000,
    "one",
]


@pytest.fixture()
def odd_docs(spark):
    """Ids from 0, one null id, a repeated row, and columns with names the operators use."""
    rows = [(k, text, "site", k) for k, text in enumerate(ODD_TEXTS)]
    rows += [(None, "No id here.", None, 1), rows[3]]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens long")


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
