"""Queries that run each operator with its production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and ``benchmark``
(item_id, text). Each query returns one row per document, with digests in place of large operator outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)
from tokenizers import Tokenizer

from tillworks.llm import (
    decontamination,
    mixing,
    pii,
    quality,
    sharding,
    simhash,
    token_files,
    tokenizing,
    toxicity,
)
from tillworks.llm.columns import text_or_empty
from tillworks.operators.ordering import with_row_number
from tillworks.sources.scratch import new_scratch_path
from tillworks.sources.tables import read_table, read_tables

SHARDS = 24
RECORD_HEADER_BYTES = 8

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the fixed rules and those for its language and source."""
    evaluated = quality.evaluate_quality(read_table(spark, sf_dir, "documents"))
    return evaluated.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "broken_rules"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` third of the labels."""
    docs, labels = read_tables(spark, sf_dir, "documents", "labels")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    scores = toxicity.score_toxicity(
        docs, toxicity.train_toxicity(docs, labels.filter(~is_held_out))
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a manifest of each document's position, size and checksum across 24 shuffled shards.

    Null text is treated as empty. ``law`` records that shards are balanced by row count. Adding a shard reassigns
    all rows, so ``grown_shard`` is null.
    """
    return sharding.assign_shards(
        read_table(spark, sf_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words that the standard mix samples from each document."""
    return mixing.count_sampled_words(
        plan_standard_mix(read_table(spark, sf_dir, "documents"))
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return decontamination.flag_contaminated(
        *read_tables(spark, sf_dir, "documents", "benchmark")
    )


def token_file_contents(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as entropy-coded token ids, then read the files back and summarize their contents."""
    tokenizer = Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    tokens = tokenizing.tokenize(
        read_table(spark, sf_dir, "documents"), tokenizer, EOS_TOKEN_ID, by_words=True
    )
    path = new_scratch_path(spark, "tokens")
    token_files.write_token_files(tokens, path, tokenizer.get_vocab_size())
    written_docs = token_files.read_documents(spark, path)
    return written_docs.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a digest of base rule matches, plus all PII spans, including discovered ones."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_rule_spans(*kinds: str) -> Column:
        return F.filter(
            "spans", lambda span: (span["iteration"] == 0) & span["kind"].isin(*kinds)
        )

    kinds = [rule.kind for rule in pii.BASE_RULES]
    return pii.find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_rule_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(serialize_spans(filter_rule_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        size(F.filter("spans", lambda span: span["iteration"] > 0))
        .cast("long")
        .alias("n_discovered"),
    )


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix 1.5 times the size of the corpus, with at most two epochs per source.

    Sources are sorted by name, nulls last, and assigned the repeating weights 5, 2, 1.
    """
    documents = mixing.count_document_words(docs)
    sources = with_row_number(
        documents.select("origin.source").distinct(),
        "number",
        [asc_nulls_last("source")],
    )
    weight = lit(list(SOURCE_WEIGHTS))[
        ((col("number") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    ]
    return mixing.plan_mix(
        documents, sources.withColumn("weight", weight), MIX_SHARE, MAX_EPOCHS
    )
