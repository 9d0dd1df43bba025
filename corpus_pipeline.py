"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All but the last preserve their input columns,
including extra ones. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import sys
from argparse import ArgumentParser
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, struct, when

from loanlens.commands import run_command
from loanlens.llm.language import filter_by_language
from loanlens.llm.language_model import fit_language_model
from loanlens.llm.mixing import sample_by_plan, document_sizes
from loanlens.llm.queries import (
    pack_with_checksums,
    read_corpus_table,
    plan_standard_mix,
)
from loanlens.llm.simhash import drop_near_duplicates
from loanlens.llm.stages import StageResult, run_stages
from loanlens.llm.substrings import remove_repeated_passages
from loanlens.session import build_session
from loanlens.sources.files import FileSystem
from loanlens.sources.scratch import scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be identified.

    The model is fitted on the input's ``lang`` labels, or on the corpus if the input is unlabelled.
    Null and empty texts are dropped. A null ``lang`` or ``source`` is allowed; duplicates are kept.
    """
    is_labelled = not docs.filter(isnotnull("lang")).isEmpty()
    training_docs = (
        docs if is_labelled else read_corpus_table(spark, sf_dir, "documents")
    )
    return filter_by_language(docs, fit_language_model(training_docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id per cluster linked at Hamming distance <= 2.

    Texts without words form one cluster. Duplicate rows are collapsed and null ids are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 20-word passages and drop documents left empty as a result.

    ``n_chars`` is recomputed for modified texts. Null or empty texts and rows with a null id pass
    through unchanged. Rows that share an id are not deduplicated against each other.
    """
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", _non_text_columns(docs))
    )
    retained = deduped.filter(
        (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(
        col("others.n_chars")
    )
    overrides = {"text": col("text"), "n_chars": n_chars}
    return retained.select(
        *[overrides.get(c, col("others")[c]).alias(c) for c in docs.columns]
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share; copies keep their document id.

    A null source is its own group, and a null text has zero words. Rows that share an id get the
    same sampling decision.
    """
    return sample_by_plan(docs, plan_standard_mix(document_sizes(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per chunk, with its sequence, offset and token ids.

    Every copy of a document is packed. A null or empty text produces only the end token.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    return spark.read.parquet(
        prepare(spark, sf_dir, scratch_path(spark, "corpus"))[-1].path
    )


def prepare(spark: SparkSession, sf_dir: str, folder: str) -> list[StageResult]:
    """Write each stage's output to ``folder``. Rerunning skips the completed stages."""
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    source_uri = FileSystem(spark.sparkContext, sf_dir).qualified(sf_dir)
    return run_stages(
        read_corpus_table(spark, sf_dir, "documents"), source_uri, stages, folder
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run or resume corpus preparation and print each stage's table and row count as JSON."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--corpus", required=True, help="the folder with documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' tables"
    )
    args = parser.parse_args(argv)
    job = partial(prepare, build_session("loanlens corpus"), args.corpus, args.output)
    return run_command(
        "preparing the corpus", lambda: [asdict(result) for result in job()]
    )


def _non_text_columns(docs: DataFrame) -> Column:
    return struct(docs.drop("text")["*"]).alias("others")


if __name__ == "__main__":
    sys.exit(main())
