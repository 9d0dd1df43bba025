"""Small test corpora and reference implementations. All texts are synthetic."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Mapping
from functools import cache
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from loanlens.llm.queries import TOKENIZER_FILE
from tests.support import sample_export

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  TWO",
    "one two three",
    "  leading and trailing space \n",
    "É é İ ß ΟΔΟΣ é ́x 😀 漢字かな",
    "no break em\u0085next\x1cseparator \x00 nul",
    "it's 1,234.5 <|endoftext|> don't<|startoftext|>x",
    "x" * 5_000,
    "again " * 90,
)


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def generate_text(
    rng: Random, n_words: int, syllables: str = "ka lo mi ne su tor ban el ri"
) -> str:
    """Generate synthetic words with random punctuation and line breaks."""
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip()


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with up to ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> Mapping[int, int]:
    """Map each node to the smallest node in its component, using label propagation."""
    labels = {node: node for node in nodes}
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            changed |= labels[a] != labels[b]
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@cache
def plain_tokenizer(file: str = TOKENIZER_FILE) -> Tokenizer:
    """Load the Hugging Face tokenizer directly, without the project's wrappers."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))


def reference_token_ids(
    text: str | None, eos_id: int, file: str = TOKENIZER_FILE
) -> list[int]:
    """Encode the full text in a single tokenizer call and append ``eos_id``."""
    return [
        *plain_tokenizer(file).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def read_sample_column(scale: str, table: str, column: str) -> dict:
    """Read a column of a sample table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{sample_export(scale)}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
