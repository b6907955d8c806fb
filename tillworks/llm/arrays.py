"""Small NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``text`` each, to bound the size of derived arrays."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        chunk_ids = (np.cumsum(lengths) - lengths) // target_bytes
        boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        for start, stop in pairwise(boundaries):
            yield batch.slice(start, stop - start)


def to_code_points(texts: list[str], separator: str) -> tuple[np.ndarray, np.ndarray]:
    """Return one code point array with each text between two separators, and the offsets of the separators."""
    joined = separator.join(["", *texts, ""])
    separator_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), separator_offsets


def to_python_strings(column: pa.Array) -> list[str]:
    """Decode a non-null text column to Python strings. Invalid UTF-8 bytes become replacement characters."""
    return [
        text.decode(errors="replace")
        for text in column.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit values, so that each input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
