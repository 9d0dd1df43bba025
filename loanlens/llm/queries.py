"""Predefined queries that run each operator with its production settings on a data directory.

The directory holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from loanlens.llm import language, mixing
from loanlens.llm.embeddings import group_similar_embeddings
from loanlens.llm.language_model import fit_language_model
from loanlens.llm.packing import pack_documents, explode_pieces
from loanlens.llm.quality import fit_quality_model, score_quality
from loanlens.llm.runtime import repartition_if_small
from loanlens.llm.simhash import simhash_groups
from loanlens.llm.substrings import remove_repeated_passages
from loanlens.llm.token_files import read_token_documents, write_token_files
from loanlens.llm.tokenizing import DocumentTokenizer
from loanlens.llm.toxicity import fit_toxicity_model, score_toxicity
from loanlens.sources.export import export_path
from loanlens.sources.scratch import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning by its first column if it is small."""
    df = spark.read.parquet(export_path(data_dir, name))
    return repartition_if_small(df, df.columns[0])


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back and return each document's location and checksum."""
    output_dir = scratch_path(spark, "tokens")
    tokenizer = DocumentTokenizer.load(TOKENIZER_FILE, end_id=2)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), output_dir, tokenizer
    )
    return with_checksum(read_token_documents(spark, output_dir)).drop("token_ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a quarter of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _fold_id(4) == 2
    model = fit_quality_model(
        docs, _read_labels(spark, data_dir, "quality").filter(~is_held_out)
    )
    return _to_predictions(score_quality(docs, model), is_held_out, threshold=0.7)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the location of each piece."""
    return pack_with_checksums(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by weight and return the number of words sampled from each document."""
    sizes = mixing.document_sizes(read_corpus_table(spark, data_dir, "documents"))
    sampled_words = (col("copies") * col("size")).alias("taken")
    with_copies = mixing.count_copies(sizes, plan_standard_mix(sizes))
    return with_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a fifth of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _fold_id(5) == 0
    model = fit_toxicity_model(
        docs, _read_labels(spark, data_dir, "toxic").filter(~is_held_out)
    )
    return _to_predictions(score_toxicity(docs, model), is_held_out, threshold=0.5)


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return per-document word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


PASSAGE_REMOVALS_SQL = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
    ), windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER onward AS passage
        FROM words
        WINDOW onward AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
        )
        QUALIFY count(*) OVER onward = 20
    ), repeats AS (
        SELECT doc_id, place FROM windows
        QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
    ), covered AS (
        SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats
    ), kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
        FROM words ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(text, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)
"""


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify document and web page languages; each row has either ``doc_id`` or ``page_id``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    web_pages = language.page_evidence(read_corpus_table(spark, data_dir, "pages"))
    evidence = language.document_evidence(docs).unionByName(
        web_pages, allowMissingColumns=True
    )
    return language.identify_languages(
        evidence, fit_language_model(docs), ["doc_id", "page_id"]
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings at a cosine similarity threshold of 0.95 and keep one per group."""
    return group_similar_embeddings(
        spark.read.parquet(export_path(data_dir, "embeddings"))
    )


def plan_standard_mix(sizes: DataFrame) -> DataFrame:
    """Plan a mix that preserves corpus size, with cyclic weights 1, 2, 3 and at most 3 epochs."""
    sources = mixing.cyclic_weights(mixing.source_sizes(sizes), SOURCE_WEIGHTS)
    return mixing.plan_mix(sizes, mixing.source_targets(sources))


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents and return each piece with its token ids and their checksum."""
    sequences = pack_documents(docs, DocumentTokenizer.load(TOKENIZER_FILE, end_id=1))
    return with_checksum(explode_pieces(sequences)).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the checksum of ``token_ids``."""
    return tokens.withColumn("ids_crc32", crc32("token_ids"))


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    labels = spark.read.parquet(export_path(data_dir, "labels"))
    return labels.select("doc_id", col(label_col).alias("label"))


def _to_predictions(
    scores: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
