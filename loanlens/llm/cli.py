"""Run one step of corpus preparation. Exits with 2 on missing settings and with 1 if it fails."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from loanlens.commands import Command, add_commands, run_command
from loanlens.errors import InputError
from loanlens.llm import mixing
from loanlens.llm.embeddings import group_similar_embeddings
from loanlens.llm.language import filter_by_language
from loanlens.llm.language_model import LanguageModel, fit_language_model
from loanlens.llm.model_files import load_model, save_model
from loanlens.llm.packing import pack_documents
from loanlens.llm.quality import QualityModel, fit_quality_model, score_quality
from loanlens.llm.simhash import drop_near_duplicates
from loanlens.llm.sketches import Sketcher
from loanlens.llm.substrings import remove_repeated_passages
from loanlens.llm.token_files import write_token_files
from loanlens.llm.tokenizing import DocumentTokenizer
from loanlens.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from loanlens.session import build_session
from loanlens.sources.files import FileSystem

_OPTIONS: dict[str, dict[str, Any]] = {
    "docs": {"help": "Parquet with doc_id and text"},
    "vectors": {"help": "Parquet with vec_id and embedding"},
    "output": {"help": "a path that does not exist yet"},
    "model": {"help": "the file that a fit command wrote"},
    "labels": {"help": "Parquet with doc_id and a column of 0 and 1"},
    "label": {"help": "the name of that column", "default": "label"},
    "languages": {
        "help": "the codes to keep; all if none",
        "nargs": "+",
        "default": None,
    },
    "max-distance": {
        "help": "the most bits in which copies differ",
        "type": int,
        "default": 2,
    },
    "window-words": {
        "help": "the length of the shortest passage",
        "type": int,
        "default": 20,
    },
    "threshold": {
        "help": "the least cosine that links",
        "type": float,
        "default": 0.95,
    },
    "fraction": {
        "help": "the share of shingles to keep",
        "type": float,
        "default": 1 / 8,
    },
    "weights": {
        "help": "JSON from sources to weights; others are left out",
        "type": json.loads,
    },
    "share": {
        "help": "the mix's size against the corpus's",
        "type": float,
        "default": 1.0,
    },
    "max-epochs": {"help": "the most copies of a document", "type": int, "default": 3},
    "tokenizer": {
        "help": "a vocabulary file, by its path or by its name in TOKENIZER_DIR"
    },
    "end-id": {"help": "the token id that closes a document", "type": int},
    "length": {"help": "the token ids in a sequence", "type": int, "default": 2_048},
}
_TABLE_OPTIONS = ("docs", "vectors", "labels")


def _select_labels(args: Namespace) -> DataFrame:
    return args.labels.select("doc_id", args.label).toDF("doc_id", "label")


def _fit_language(args: Namespace) -> None:
    """Fit a language identification model on the documents' lang column and save it."""
    save_model(args.spark, fit_language_model(args.docs), args.output)


def _fit_quality(args: Namespace) -> None:
    """Fit a quality model on labelled documents and save it."""
    save_model(
        args.spark, fit_quality_model(args.docs, _select_labels(args)), args.output
    )


def _fit_toxicity(args: Namespace) -> None:
    """Fit a toxicity model on labelled documents and save it."""
    save_model(
        args.spark, fit_toxicity_model(args.docs, _select_labels(args)), args.output
    )


def _filter_languages(args: Namespace) -> DataFrame:
    """Filter documents by the language a saved model predicts from their text and source."""
    model = load_model(args.spark, LanguageModel, args.model)
    return filter_by_language(args.docs, model, args.languages)


def _score_quality(args: Namespace) -> DataFrame:
    """Score every document with a saved quality model."""
    return score_quality(args.docs, load_model(args.spark, QualityModel, args.model))


def _score_toxicity(args: Namespace) -> DataFrame:
    """Score every document with a saved toxicity model."""
    return score_toxicity(args.docs, load_model(args.spark, ToxicityModel, args.model))


def _drop_near_duplicates(args: Namespace) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(args.docs, max_distance=args.max_distance)


def _remove_duplicate_passages(args: Namespace) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence."""
    return remove_repeated_passages(args.docs, args.window_words)


def _group_embeddings(args: Namespace) -> DataFrame:
    """Group near-duplicate vectors and flag one per group to keep."""
    return group_similar_embeddings(args.vectors, args.threshold)


def _sketch(args: Namespace) -> DataFrame:
    """Compute a sketch of each document for estimating containment and resemblance."""
    sketches_df = Sketcher(args.fraction).add_sketches(args.docs, {"sketch": "text"})
    return sketches_df.select("doc_id", "sketch")


def _mix(args: Namespace) -> DataFrame:
    """Upsample or downsample each source to its target weight, measured in words."""
    doc_sizes = mixing.document_sizes(args.docs)
    source_weights = mixing.named_weights(mixing.source_sizes(doc_sizes), args.weights)
    targets = mixing.source_targets(source_weights, args.share, args.max_epochs)
    return mixing.sample_by_plan(args.docs, mixing.plan_mix(doc_sizes, targets))


def _pack(args: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    tokenizer = DocumentTokenizer.load(args.tokenizer, args.end_id)
    return pack_documents(args.docs, tokenizer, args.length)


def _write_tokens(args: Namespace) -> None:
    """Tokenize the documents into Arrow files that a trainer can memory-map."""
    tokenizer = DocumentTokenizer.load(args.tokenizer, args.end_id)
    write_token_files(args.docs, args.output, tokenizer, args.length)


# Each action returns a DataFrame to write, or None if it writes its own output.
_COMMANDS: dict[str, Command] = {
    "fit-language": (_fit_language, "docs output"),
    "fit-quality": (_fit_quality, "docs labels label output"),
    "fit-toxicity": (_fit_toxicity, "docs labels label output"),
    "keep-languages": (_filter_languages, "docs model languages output"),
    "score-quality": (_score_quality, "docs model output"),
    "score-toxicity": (_score_toxicity, "docs model output"),
    "drop-near-duplicates": (_drop_near_duplicates, "docs max-distance output"),
    "cut-passages": (_remove_duplicate_passages, "docs window-words output"),
    "group-embeddings": (_group_embeddings, "vectors threshold output"),
    "sketch": (_sketch, "docs fraction output"),
    "mix": (_mix, "docs weights share max-epochs output"),
    "pack": (_pack, "docs tokenizer end-id length output"),
    "write-tokens": (_write_tokens, "docs tokenizer end-id length output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = ArgumentParser(prog="loanlens.llm", description=__doc__)
    add_commands(parser, _COMMANDS, _OPTIONS)
    args = parser.parse_args(argv)
    args.spark = build_session(f"loanlens {args.command}")
    return run_command(args.command, partial(_execute, args))


def _execute(args: Namespace) -> None:
    # Fail fast: Spark would only report an existing output path after most of the work is done.
    if FileSystem(args.spark.sparkContext, args.output).exists(args.output):
        raise InputError(f"{args.output} exists already")
    for name in _TABLE_OPTIONS:
        if name in args:
            setattr(args, name, args.spark.read.parquet(getattr(args, name)))
    if (result_df := args.action(args)) is not None:
        result_df.write.parquet(args.output)
