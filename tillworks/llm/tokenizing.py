"""Convert full texts to token IDs using a tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillworks.llm.arrays import (
    split_batches_by_text_size,
    to_list_array,
    to_python_strings,
)
from tillworks.llm.columns import text_or_empty

_BYTES_PER_BATCH = 1 << 22
_WORDS_PER_CALL = 256
_MAX_CACHE_BYTES = 1 << 26


def get_id_dtype(vocabulary_size: int) -> np.dtype:
    """Return the unsigned little-endian dtype used to pack token IDs for the given vocabulary size."""
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


def tokenize(
    docs: DataFrame, tokenizer: Tokenizer, eos_id: int, by_words: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and packed token ``ids``, without truncation or special tokens, plus ``eos_id``.

    Null or empty text produces only ``eos_id``. Duplicate rows and null document IDs are preserved.

    Set ``by_words`` only if the tokenizer discards whitespace and tokenizes each word independently. Workers then
    encode each distinct word once and cache the result, producing the same IDs several times faster.
    """
    if not 0 <= eos_id < tokenizer.get_vocab_size():
        raise ValueError(f"the end id {eos_id} is not in the vocabulary")
    id_dtype = get_id_dtype(tokenizer.get_vocab_size())
    # Each worker loads a broadcast only once, so cache the encoder in it for reuse by later tasks.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer.to_str()}
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = (_WordEncoder if by_words else _TextEncoder)(
                broadcast.value["definition"]
            )
        encoder = broadcast.value["encoder"]
        eos_bytes = np.array(eos_id, id_dtype).tobytes()
        for batch in split_batches_by_text_size(batches, _BYTES_PER_BATCH):
            packed_docs = [
                ids.astype(id_dtype).tobytes() + eos_bytes
                for ids in encoder.encode(batch["text"])
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": pa.array(packed_docs, pa.binary())}
            )

    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(encode, "doc_id long, ids binary")


class _TextEncoder:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            np.array(self._tokenizer.encode(text, add_special_tokens=False).ids)
            for text in to_python_strings(texts)
        ]


class _WordEncoder(_TextEncoder):
    """Caches token IDs per word, up to a size limit. Nothing is evicted, since frequent words tend to appear early."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._words = pa.array([], pa.string())
        self._packing = get_id_dtype(self._tokenizer.get_vocab_size())
        self._ids = pa.array([], pa.list_(pa.from_numpy_dtype(self._packing)))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return np.split(
            ids.values.to_numpy(), ids.offsets.take(word_lists.offsets).to_numpy()[1:-1]
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table on the smaller side (this batch's words) and probe it with the cache.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [
                self._ids,
                *map(
                    self._encode_words,
                    batched(to_python_strings(misses), _WORDS_PER_CALL),
                ),
            ]
        )
        if self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_indices)

    def _encode_words(self, words: tuple[str, ...]) -> pa.ListArray:
        """Encode the words as one joined string, which is faster than one call per word, then split by offset."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        next_word_starts = np.cumsum(np.fromiter(map(len, words), np.intp) + 1)
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.intp)
        lengths = np.bincount(
            np.searchsorted(next_word_starts, token_starts, "right"),
            minlength=len(words),
        )
        return to_list_array(np.array(encoding.ids, self._packing), lengths)
