"""Compact serialization of hashed word windows for the Spark shuffle, at about ten bytes each.

One Spark row per window would be several times the size of the corpus. Instead, a packed row
batches the windows from one sender to one receiver, with raw ``hashes`` and compressed positions
(``places``). Known duplicates are shuffled without their hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from loanlens.llm.ragged import binary_array, flatten_binary_array, concat_ranges
from loanlens.llm.text import Spans, TokenizedWords, splitmix64_finalize

PACKED_SCHEMA = "receiver int, hashes binary, places binary"

# Row indices of a positions array, which has one column per window.
_DOC_ID, _START, _BUCKET = _PLACE = range(3)


@dataclass(frozen=True)
class WindowHashes:
    """Candidate first occurrences (``hashes``, ``places``) and duplicate positions (``repeats``)."""

    hashes: np.ndarray
    places: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of_texts(
        cls, doc_ids: np.ndarray, texts: pa.Array, width: int, n_buckets: int
    ) -> WindowHashes:
        """Hash every window of ``width`` words and bucket it by a second, independent hash."""
        words = TokenizedWords.of(texts)
        spans = Spans.windows(words.lengths, width)
        buckets = ((spans.hashes(words.hashes(seed=1)) >> 16) % n_buckets).view(
            np.int64
        )
        positions = np.stack(
            [np.repeat(doc_ids, spans.counts), concat_ranges(0, spans.counts), buckets]
        )
        return cls(spans.hashes(words.hashes(seed=0)), positions, positions[:, :0])

    @classmethod
    def unpack(cls, rows: pa.Table) -> WindowHashes:
        """Deserialize packed rows into a single ``WindowHashes``."""
        has_hashes = rows["hashes"].is_valid()
        candidates = rows.filter(has_hashes)
        duplicates = rows.filter(rows["hashes"].is_null())
        hashes = flatten_binary_array(candidates["hashes"], "<u8")
        return cls(hashes, _unpack_positions(candidates), _unpack_positions(duplicates))

    def sifted(self, n_buckets: int) -> WindowHashes:
        """Deduplicate windows, keeping the first occurrence and moving later ones to ``repeats``.

        Duplicates are rebucketed by document ID so that a common passage does not cause skew.
        """
        keys = self.hashes ^ self.places[_BUCKET].view(np.uint64)
        order = np.argsort(keys)
        is_equal = np.diff(keys[order]) == 0
        keep_mask = np.ones(len(keys), bool)
        keep_mask[order[1:][is_equal]] = keep_mask[order[:-1][is_equal]] = False

        non_unique = np.flatnonzero(~keep_mask)
        non_unique = non_unique[
            np.lexsort(
                (self.places[_START, non_unique], self.places[_DOC_ID, non_unique])
            )
        ]
        _, first_indices, inverse = np.unique(
            keys[non_unique], return_index=True, return_inverse=True
        )
        keep_mask[non_unique[first_indices]] = True
        positions = self.places[:, non_unique]
        duplicates = positions[
            :, (positions != positions[:, first_indices[inverse]]).any(axis=0)
        ]
        duplicates[_BUCKET] = (
            splitmix64_finalize(duplicates[_DOC_ID].view(np.uint64)) % n_buckets
        )
        return WindowHashes(
            self.hashes[keep_mask],
            self.places[:, keep_mask],
            np.hstack([self.repeats, duplicates]),
        )

    def pack(self, sender: int, group_size: int) -> pa.Table:
        """Serialize the windows into packed rows keyed by receiver.

        Each group of ``group_size`` buckets has that many receivers, with senders assigned to them
        round-robin. With a group size of 1, the receiver ID equals the bucket ID.
        """
        window_sets = (self.places, self.hashes), (self.repeats, None)
        return pa.concat_tables(
            _pack_windows(
                positions[_BUCKET] // group_size * group_size + sender % group_size,
                positions,
                hashes,
            )
            for positions, hashes in window_sets
        )

    def covered_runs(self, width: int) -> pa.Table:
        """Return the word ranges covered by duplicates, merging consecutive overlapping windows."""
        doc_ids = self.repeats[_DOC_ID]
        starts = self.repeats[_START]
        gaps = np.diff(starts)
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (np.diff(doc_ids) != 0) | (gaps < 0) | (gaps > width)
        return pa.table(
            {
                "doc_id": doc_ids[is_boundary[:-1]],
                "start": starts[is_boundary[:-1]].astype(np.int32),
                "end": starts[is_boundary[1:]].astype(np.int32) + width,
            }
        )


def _pack_windows(
    receivers: np.ndarray, positions: np.ndarray, hashes: np.ndarray | None
) -> pa.Table:
    # Downcast the keys, because NumPy uses radix sort for small integer types.
    sort_keys = receivers.astype(np.min_scalar_type(receivers.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    receivers, positions = receivers[order], positions[:, order]
    bounds = np.flatnonzero(np.diff(receivers, prepend=-1, append=-1))
    packed = [
        _compress_positions(positions[:, start:end])
        for start, end in zip(bounds, bounds[1:])
    ]
    null_hashes = pa.nulls(len(packed), pa.binary())
    return pa.table(
        {
            "receiver": receivers[bounds[:-1]].astype(np.int32),
            "hashes": (
                null_hashes
                if hashes is None
                else binary_array(hashes[order], np.diff(bounds))
            ),
            "places": pa.array(packed, pa.binary()),
        }
    )


def _unpack_positions(rows: pa.Table) -> np.ndarray:
    empty = np.zeros((len(_PLACE), 0), np.int64)
    return np.hstack([empty, *map(_decompress_positions, rows["places"].to_pylist())])


def _compress_positions(positions: np.ndarray) -> bytes:
    """Delta-encode positions, split them into byte planes and compress them with Zstandard.

    Sorted positions have small deltas, so most byte planes are constant.
    """
    deltas = np.array(positions, "<i8", order="C")
    deltas[:, 1:] -= positions[:, :-1]
    # Zigzag-encode so that small negative deltas also have zero high bytes.
    zigzag = deltas << 1 ^ deltas >> 63
    planes = zigzag.view(np.uint8).reshape(len(_PLACE), -1, 8).transpose(0, 2, 1)
    return zstandard.compress(planes.tobytes(), 1)


def _decompress_positions(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        len(_PLACE), 8, -1
    )
    zigzag = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u8")[..., 0]
    return np.cumsum((zigzag >> 1 ^ -(zigzag & 1)).view(np.int64), axis=1)
