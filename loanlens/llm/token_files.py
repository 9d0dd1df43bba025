"""Token ids stored as Arrow stream files of fixed-length sequences, for a trainer to memory-map.

A folder contains ``*.arrows`` files and a Parquet table ``index`` with one row per file.
Documents are packed contiguously within a file, and only the last sequence is padded.
Each row of a file is one sequence:

- ``input_ids``: fixed-size list of uint16, or of uint32 for a larger vocabulary
- ``attention_mask``: fixed-size list of booleans, false on padding
- ``doc_ids``, ``doc_offsets``: ids and start offsets of the documents that begin in the sequence

Each task attempt uses unique file names and the index is written last, so files orphaned by a lost
executor are never indexed, and a folder without an index is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanlens.errors import InputError
from loanlens.llm.ragged import (
    binary_array,
    bounded_slices,
    list_array,
    lengths_to_offsets,
)
from loanlens.llm.runtime import select_id_and_text, ship_library
from loanlens.llm.text import MAX_SLICE_ROWS, iter_text_slices
from loanlens.llm.tokenizing import TOKEN_ID_DTYPE, DocumentTokenizer
from loanlens.operators.ordered import with_running_aggregates, mergeable_sum
from loanlens.session import get_shuffle_partitions
from loanlens.sources.files import FileSystem
from loanlens.sources.scratch import materialize

_BATCH_TOKENS = 1 << 20
_FILE_STATS_SCHEMA = (
    "file string, task long, n_documents long, n_tokens long, n_sequences long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"

# (doc ids, flattened token ids, token count per document)
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: DocumentTokenizer,
    sequence_length: int = 2_048,
    file_tokens: int = 1 << 25,
) -> None:
    """Tokenize all documents and write them to a new folder in ascending ``doc_id`` order.

    A null or empty text encodes to just the end id. Every row is written: null ids sort first, and
    rows that share an id are ordered by text. Files roll over soon after reaching ``file_tokens``
    tokens, always at a document boundary. Empty input produces an empty index. The folder must be
    accessible to both Spark and PyArrow on every executor.
    """
    spark = docs.sparkSession
    filesystem = FileSystem(spark.sparkContext, folder)
    folder = filesystem.qualified(folder)
    if filesystem.exists(f"{folder}/index"):
        raise InputError(f"{folder} already holds token files")
    ship_library(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for file_index, chunks in enumerate(
            _encode_file_chunks(batches, tokenizer, file_tokens)
        ):
            doc_ids, token_ids, lengths = zip(*chunks)
            sequences = _pack_sequences(
                pa.concat_arrays(doc_ids),
                token_ids,
                np.concatenate(lengths),
                sequence_length,
            )
            name = f"part-{partition_id:06d}-{file_index:05d}-{uuid4().hex}.arrows"
            _write_arrow_stream(
                sequences, folder, name, max(1, _BATCH_TOKENS // sequence_length)
            )
            entry = {
                "file": name,
                "task": partition_id,
                "n_documents": sum(map(len, doc_ids)),
                "n_tokens": sum(map(len, token_ids)),
                "n_sequences": len(sequences),
            }
            yield pa.RecordBatch.from_pylist([entry])

    partitioned = select_id_and_text(docs).repartitionByRange("doc_id")
    file_stats = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_partition, _FILE_STATS_SCHEMA
    )
    offset_aggs = {
        "first_token": mergeable_sum(col("n_tokens")),
        "first_sequence": mergeable_sum(col("n_sequences")),
    }
    index = with_running_aggregates(
        materialize(file_stats), [], ["file"], col("task"), before=offset_aggs
    )
    index.drop("task").write.parquet(f"{folder}/index")


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as documents with ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's global token offset, excluding padding. ``token_ids`` holds
    little-endian unsigned 32-bit integers.
    """
    ship_library(spark)
    folder = FileSystem(spark.sparkContext, folder).qualified(folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _unpack_documents(
                    _read_arrow_stream(folder, entry["file"]), entry["first_token"]
                )

    index = spark.read.parquet(f"{folder}/index").select("file", "first_token")
    n_partitions = max(1, min(index.count(), get_shuffle_partitions(spark)))
    return index.repartitionByRange(n_partitions, "file").mapInArrow(
        read_files, _DOCUMENTS_SCHEMA
    )


class TokenSequences(Sequence):
    """Random access to the sequences in a folder, without Spark.

    Each item is a pair of Arrow arrays: the token ids and their attention mask. Local files are
    memory-mapped, so both arrays and ``ids.to_numpy()`` are zero-copy views. Remote files are
    downloaded in full.
    """

    def __init__(self, folder: str, max_open_files: int = 16) -> None:
        filesystem, path = _resolve_filesystem(folder)
        index = pq.read_table(f"{path}/index", filesystem=filesystem).sort_by(
            "first_sequence"
        )
        self._files = index["file"].to_pylist()
        self._offsets = lengths_to_offsets(index["n_sequences"].to_numpy())
        self._open = lru_cache(max_open_files)(partial(_read_arrow_stream, folder))

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        index = range(len(self))[index]
        file_index = np.searchsorted(self._offsets, index, "right") - 1
        sequences = self._open(self._files[file_index])
        row = index - self._offsets[file_index]
        return (
            sequences["input_ids"][row].values,
            sequences["attention_mask"][row].values,
        )


def _encode_file_chunks(
    batches: Iterator[pa.RecordBatch], tokenizer: DocumentTokenizer, file_tokens: int
) -> Iterator[list[_EncodedBatch]]:
    chunks, n_tokens = [], 0
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            token_ids, lengths = tokenizer.encode(texts)
            # Copy the doc ids: a slice would keep the batch's texts in memory until the file is full.
            chunks.append(
                (pa.concat_arrays([batch["doc_id"][rows]]), token_ids, lengths)
            )
            n_tokens += len(token_ids)
            if n_tokens >= file_tokens:
                yield chunks
                chunks, n_tokens = [], 0
    if chunks:
        yield chunks


def _pack_sequences(
    doc_ids: pa.Array, token_ids: Sequence[np.ndarray], lengths: np.ndarray, width: int
) -> pa.Table:
    offsets = lengths_to_offsets(lengths)
    n_tokens = offsets[-1]
    padded = np.concatenate(
        [*token_ids, np.zeros(-n_tokens % width, token_ids[0].dtype)]
    )
    mask = np.repeat([True, False], [n_tokens, len(padded) - n_tokens])
    rows, doc_offsets = np.divmod(offsets[:-1], width)
    doc_start_counts = np.bincount(rows, minlength=len(padded) // width)
    return pa.table(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, width),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, width),
            "doc_ids": list_array(doc_ids, doc_start_counts),
            "doc_offsets": list_array(doc_offsets.astype(np.int32), doc_start_counts),
        }
    )


def _unpack_documents(
    sequences: pa.Table, first_token: int
) -> Iterator[pa.RecordBatch]:
    token_ids = pc.list_flatten(sequences["input_ids"])
    n_tokens = pc.sum(pc.list_flatten(sequences["attention_mask"])).as_py()
    doc_ids = sequences["doc_ids"].combine_chunks().flatten()
    doc_offsets = sequences["doc_offsets"].combine_chunks()
    width = sequences["input_ids"].type.list_size
    starts = (
        doc_offsets.value_parent_indices().to_numpy() * width
        + doc_offsets.flatten().to_numpy()
    )
    offsets = np.append(starts, n_tokens)
    lengths = np.diff(offsets)
    for rows in bounded_slices(lengths, _BATCH_TOKENS, MAX_SLICE_ROWS):
        batch_token_ids = (
            token_ids[offsets[rows.start] : offsets[rows.stop]]
            .to_numpy()
            .astype(TOKEN_ID_DTYPE)
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[rows],
                "start": first_token + starts[rows],
                "n_tokens": lengths[rows],
                "token_ids": binary_array(batch_token_ids, lengths[rows]),
            }
        )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(folder).scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), folder.removeprefix("file:")
    # Hadoop and PyArrow use different URI schemes for S3.
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _write_arrow_stream(
    sequences: pa.Table, folder: str, name: str, batch_rows: int
) -> None:
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    with (
        filesystem.open_output_stream(f"{path}/{name}") as sink,
        pa.ipc.new_stream(sink, sequences.schema) as writer,
    ):
        writer.write_table(sequences, batch_rows)


def _read_arrow_stream(folder: str, name: str) -> pa.Table:
    filesystem, path = _resolve_filesystem(folder)
    with filesystem.open_input_file(f"{path}/{name}") as source:
        return pa.ipc.open_stream(source).read_all()
