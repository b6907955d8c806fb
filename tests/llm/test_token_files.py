"""Token files round-trip the tokenizer's ids exactly."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, generate_text, read_sample_table
from tillworks.llm import queries, rans, token_files
from tillworks.llm.tokenizing import tokenize


def load(filename=queries.TOKENIZER_FILE):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


def tokenize_reference(tokenizer, texts):
    return [
        [*encoding.ids, 1]
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def make_encoded_block(count, vocabulary_size=100_000):
    ids = np.random.default_rng(count).zipf(1.3, count) % vocabulary_size
    coder = rans.RansCoder(
        rans.normalize_frequencies(np.bincount(ids, minlength=vocabulary_size))
    )
    return ids, coder, coder.encode(ids)


@pytest.mark.parametrize(
    ("count", "vocabulary_size"), [(0, 5), (1, 5), (511, 1), (512, 2), (1025, 100_000)]
)
def test_blocks_round_trip(count, vocabulary_size):
    ids, coder, block = make_encoded_block(count, vocabulary_size)
    assert coder.decode(block).tolist() == ids.tolist()


def test_large_block_compresses_near_entropy_and_decodes_from_checkpoint():
    ids, coder, block = make_encoded_block(1_200_000)
    probabilities = np.unique_counts(ids).counts / len(ids)
    assert (
        len(block)
        < 1.04 * len(ids) * -(probabilities * np.log2(probabilities)).sum() / 8
    )
    assert (coder.decode(block) == ids).all()

    # Deliberately corrupt the first segment; later segments decode independently of it.
    corrupted = block[:100_000] + bytes(8) + block[100_008:]
    assert (coder.decode(corrupted, 600_000, 1_100_000) == ids[600_000:1_100_000]).all()
    for invalid_block in (corrupted, block[:-400], block[:5]):
        with pytest.raises(rans.CorruptBlockError):
            coder.decode(invalid_block)


def test_encode_rejects_id_with_zero_frequency():
    with pytest.raises(ValueError, match="no frequency"):
        rans.RansCoder(rans.normalize_frequencies(np.array([3, 0]))).encode(
            np.array([0, 1])
        )


def test_sample_round_trips_in_doc_id_order(spark, sample_folder):
    texts = dict(
        sorted(
            (doc["doc_id"], doc["text"])
            for doc in read_sample_table(sample_folder, "documents")
        )
    )
    expected, start = [], 0
    for doc_id, ids in zip(texts, tokenize_reference(load(), texts.values())):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_file_contents(spark, sample_folder).collect()))
        == expected
    )


@pytest.mark.parametrize(
    ("name", "by_words"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_with_small_blocks(spark, tmp_path, name, by_words):
    tokenizer = load(name)
    path = str(tmp_path / "tokens")
    rng = random.Random(0)
    fragments = [*" \n\t\x0b\x1c\x00 ́eİ😀", "ΟΣ", "'s", "<|endoftext|>", "42"]
    texts = [
        None,
        "",
        "  ",
        generate_text(1, 30_000),
        *("".join(rng.choices(fragments, k=20)) for _ in range(200)),
    ]
    rows = [
        *enumerate(texts, start=-3),
        (900, "twice"),
        (900, "twice"),
        (None, "no id"),
    ]
    tokens_df = tokenize(
        documents(spark, rng.sample(rows, len(rows))), tokenizer, 1, by_words
    )
    token_files.write_token_files(
        tokens_df, path, tokenizer.get_vocab_size(), block_ids=50
    )

    expected = tokenize_reference(tokenizer, [text for _, text in rows])
    actual = sorted(
        token_files.read_documents(spark, path).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    range_ids = [
        token_id
        for row in sorted(token_files.read_range(spark, path, 70_000, 10**6).collect())
        for token_id in row.ids
    ]
    assert (
        range_ids
        and range_ids == [token_id for ids in expected for token_id in ids][70_000:]
    )


def test_empty_input_writes_no_blocks(spark, tmp_path):
    tokenizer, path = load(), str(tmp_path / "tokens")
    token_files.write_token_files(
        tokenize(documents(spark, []), tokenizer, 1), path, tokenizer.get_vocab_size()
    )
    assert (
        token_files.read_documents(spark, path).isEmpty()
        and token_files.read_range(spark, path, 0, 9).isEmpty()
    )
