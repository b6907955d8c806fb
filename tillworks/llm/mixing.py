"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed word count.
The mix is a sequence of slots. Golden-ratio points, mapped through the cumulative weights, select the source for
each slot, and a source's n-th slot is assigned its n-th shuffled block. As a result, the target weights hold for
the whole mix and for any contiguous range of it, to within a few blocks.

The schedule is computed from ids and sizes only. Text is joined in when the mix is materialized.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.llm.columns import (
    WORD_PATTERN,
    count_matches,
    document_key,
    let,
    integer_divide,
    text_or_empty,
)
from tillworks.llm.frames import pack_rows, stored, unpack_rows, with_prefix_sum
from tillworks.operators.joins import skew_join
from tillworks.sources.scratch import ScratchSpace

BLOCK_WORDS = 1024
GOLDEN_RATIO = (1 + math.sqrt(5)) / 2

_ROWS_PER_BUCKET = 32


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix. ``origin`` wraps the source in a struct to make it a null-safe join key.

    ``sources``: ``origin``, ``n_docs``, ``source_size``, ``target``.
    ``documents``: ``row_id``, ``key``, ``origin``, ``size``.
    ``pieces``: document chunks of ``n_words`` words starting at ``first_word``, each with its ``epoch``,
    destination ``slot`` and ``offset`` within that slot.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame


def count_document_words(docs: DataFrame) -> DataFrame:
    """Count the words in each row, treating null text as empty. Duplicate rows are separate documents."""
    word_count = count_matches(text_or_empty(), WORD_PATTERN)
    doc_sizes = docs.select(
        document_key().alias("key"),
        struct("source").alias("origin"),
        word_count.alias("size"),
    )
    return stored(doc_sizes.withColumn("row_id", monotonically_increasing_id()))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the corpus word count, split by ``weights`` (``source``, ``weight``).

    ``documents`` is the output of :func:`count_document_words`. Each target is capped at ``max_epochs`` times the
    source size, and the excess is redistributed to the other sources by weight. Targets are met to the nearest
    word, and no document repeats until its source is exhausted. Only a source's last block can be partial, and
    only its last document can be truncated. Null is treated as its own source. Sources without a positive weight
    and documents without words contribute nothing. The result is deterministic for a given input and seed.
    """
    if total_share < 0 or max_epochs <= 0 or block_words < 1:
        raise ValueError(
            "the share must not be negative, and the epochs and the block size must be positive"
        )
    with ScratchSpace(documents.sparkSession) as scratch:
        source_sizes = documents.groupBy("origin").agg(
            count("*").alias("n_docs"), F.sum("size").alias("source_size")
        )
        source_weights = weights.groupBy(struct("source").alias("origin")).agg(
            F.max("weight").alias("weight")
        )
        weighted = source_sizes.join(source_weights, "origin", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
        sources = stored(_with_targets(scratch.keep(weighted), total_share, max_epochs))

        quotas = sources.withColumn("quota", F.round("target").cast("long")).filter(
            "quota > 0"
        )
        slots = scratch.keep(_build_source_schedule(quotas, block_words, scratch))
        assignments = stored(_assign_blocks_to_slots(slots, seed))
    return MixPlan(
        sources,
        documents,
        _split_into_blocks(documents, quotas, block_words, seed).join(
            assignments, ["origin", "block"]
        ),
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``source_size``, source ``target`` and sampled words (``taken``)."""
    sampled_counts = plan.pieces.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
    rows = skew_join(plan.documents, plan.sources, "origin").join(
        sampled_counts, "row_id", "left"
    )
    sampled_words = zeroifnull("taken").alias("taken")
    return rows.select(
        "key.doc_id", "size", "source_size", "target", sampled_words, "origin.source"
    )


def sample_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each full row of ``docs`` once per epoch in which at least half of its words are sampled."""
    join_key = struct("key", "origin").alias("identity")
    samples = plan.pieces.groupBy(join_key, "row_id", "epoch", "size").agg(
        F.sum("n_words").alias("taken")
    )
    return unpack_rows(
        _join_document_rows(stored(samples.filter("2 * taken >= size")), docs)
    )


def build_mixed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Materialize the mix as one row per ``slot``, numbered consecutively from 0, with its ``source`` and ``texts``."""
    join_key = struct("key", "origin").alias("identity")
    piece = struct("slot", "offset", "first_word", "n_words")
    doc_chunks = stored(
        plan.pieces.groupBy(join_key, "row_id", "epoch").agg(
            collect_list(piece).alias("cuts")
        )
    )

    def split_into_chunks(spaced_words: Column) -> Column:
        def extract_chunk(span: Column) -> Column:
            text = array_join(
                F.slice(
                    spaced_words,
                    span["first_word"].cast("int") + 1,
                    span["n_words"].cast("int"),
                ),
                "",
            )
            return struct(
                span["slot"].alias("slot"),
                span["offset"].alias("offset"),
                text.alias("text"),
            )

        return transform("cuts", extract_chunk)

    words_with_whitespace = regexp_extract_all(
        "row.text", lit(rf"\s*{WORD_PATTERN}\s*"), 0
    )
    joined = _join_document_rows(doc_chunks, docs.select("doc_id", "source", "text"))
    texts = joined.select(
        "row.source", inline(let(words_with_whitespace, split_into_chunks))
    )
    sorted_texts = sort_array(collect_list(struct("offset", "text")))["text"]
    return texts.groupBy("slot", "source").agg(sorted_texts.alias("texts"))


def compute_golden_ratio_stride(n_slots: int) -> int:
    """Return a stride near ``n_slots / GOLDEN_RATIO`` that is coprime to ``n_slots``, so it visits each point once.

    Plain golden-ratio points would miss each source's share by a few blocks; this lattice meets it exactly.
    Smaller terms in the continued fraction of ``stride / n_slots`` give more evenly distributed points.
    """

    def sum_continued_fraction_terms(divisor: int) -> int:
        total, dividend = 0, n_slots
        while divisor:
            total, dividend, divisor = (
                total + dividend // divisor,
                divisor,
                dividend % divisor,
            )
        return total

    ideal_stride = round(n_slots / GOLDEN_RATIO)
    coprime_strides = (
        stride
        for stride in range(max(ideal_stride - 100, 1), ideal_stride + 101)
        if math.gcd(stride, n_slots) == 1
    )
    return min(
        coprime_strides,
        key=lambda stride: (
            sum_continued_fraction_terms(stride),
            abs(stride - ideal_stride),
        ),
    )


def _with_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources cover the remainder."""
    max_words = when(
        col("weight") > 0, col("source_size") * float(max_epochs)
    ).otherwise(0.0)
    words_per_weight = 0.0
    while True:
        is_below_cap = col("weight") * words_per_weight < max_words
        remaining_words = F.sum("source_size") * total_share - F.sum(
            when(is_below_cap, 0.0).otherwise(max_words)
        )
        required_per_weight = sources.agg(
            try_divide(remaining_words, F.sum(when(is_below_cap, col("weight"))))
        ).first()[0]
        if required_per_weight is None or required_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, max_words)
            ).drop("weight")
        words_per_weight = required_per_weight


def _build_source_schedule(
    quotas: DataFrame, block_words: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign each ``slot`` to the ``origin`` whose interval contains its point; ``point`` is the offset within it."""
    block_counts = quotas.select(
        "origin",
        integer_divide(col("quota") + block_words - 1, block_words).alias("n_blocks"),
    )
    bucket = shiftright(xxhash64("origin"), 54)
    intervals = scratch.keep(
        with_prefix_sum(block_counts, "first", col("n_blocks"), bucket, ["origin"])
    )
    n_slots = intervals.agg(F.sum("n_blocks")).first()[0] or 0

    # Bin the points and intervals to turn the range join into an equi-join.
    bin_size = math.isqrt(n_slots) + 1
    first = col("first")
    last = col("first") + col("n_blocks") - 1
    bins = intervals.withColumn(
        "cell",
        explode(
            sequence(integer_divide(first, bin_size), integer_divide(last, bin_size))
        ),
    )
    point = (
        col("id").cast("decimal(19)")
        * compute_golden_ratio_stride(n_slots)
        % max(n_slots, 1)
    ).cast("long")
    slots = quotas.sparkSession.range(n_slots).select(
        col("id").alias("slot"), point.alias("point")
    )
    candidates = slots.withColumn("cell", integer_divide(col("point"), bin_size)).join(
        bins, "cell"
    )
    return candidates.filter(col("point").between(first, last)).select(
        "slot",
        "origin",
        "n_blocks",
        (col("point") - first).alias("point"),
        (col("slot") / n_slots).alias("progress"),
    )


def _assign_blocks_to_slots(slots: DataFrame, seed: int) -> DataFrame:
    """Rank each source's slots sequentially and its blocks randomly, then join on source and rank."""
    n_buckets = _compute_bucket_count("n_blocks")
    ranked_slots = with_prefix_sum(
        slots, "rank", lit(1), floor(col("progress") * n_buckets), ["slot"], "origin"
    )

    blocks = slots.select("origin", "n_blocks", col("point").alias("block"))
    shuffle_key = xxhash64(lit(seed), "origin", "block")
    shuffled_blocks = with_prefix_sum(
        blocks,
        "rank",
        lit(1),
        pmod(shuffle_key, n_buckets),
        [shuffle_key, "block"],
        "origin",
    )
    join_keys = ["origin", "rank"]
    return (
        ranked_slots.select(*join_keys, "slot")
        .join(shuffled_blocks.select(*join_keys, "block"), join_keys)
        .drop("rank")
    )


def _split_into_blocks(
    documents: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split each source's shuffled documents into chunks at ``block`` boundaries, up to the source's word quota."""
    epochs = sequence(lit(0), integer_divide(col("quota") - 1, col("source_size")))
    doc_epochs = skew_join(documents.filter("size > 0"), quotas, "origin").withColumn(
        "epoch", explode(epochs)
    )
    shuffle_key = xxhash64(lit(seed), "epoch", "key")
    n_buckets = _compute_bucket_count("n_docs")
    bucket = col("epoch") * n_buckets + pmod(shuffle_key, n_buckets)
    doc_offsets = with_prefix_sum(
        doc_epochs,
        "start",
        col("size"),
        bucket,
        [shuffle_key, "key", "row_id"],
        "origin",
    )
    doc_offsets = doc_offsets.filter("start < quota")

    start = col("start")
    end = least(col("start") + col("size"), "quota")
    chunks = doc_offsets.withColumn(
        "block",
        explode(
            sequence(
                integer_divide(start, block_words), integer_divide(end - 1, block_words)
            )
        ),
    )
    block_start = col("block") * block_words
    chunk_start = greatest(start, block_start)
    chunk_end = least(end, block_start + block_words)
    span_cols = {
        "offset": chunk_start - block_start,
        "first_word": chunk_start - start,
        "n_words": chunk_end - chunk_start,
    }
    return chunks.withColumns(span_cols).select(
        "origin", "block", "row_id", "key", "size", "epoch", *span_cols
    )


def _compute_bucket_count(row_count_col: str) -> Column:
    """Return a bucket count giving about sqrt(n) rows per bucket, which balances the two prefix sum stages."""
    return ceil(
        col(row_count_col) / greatest(sqrt(row_count_col), lit(_ROWS_PER_BUCKET))
    )


def _join_document_rows(samples: DataFrame, docs: DataFrame) -> DataFrame:
    """Join one document ``row`` per ``identity``. Matching the join key types exactly avoids a second text shuffle."""
    join_key = struct(document_key().alias("key"), struct("source").alias("origin"))
    rows = pack_rows(docs, identity=join_key.cast(samples.schema["identity"].dataType))
    return skew_join(samples, rows.dropDuplicates(["identity"]), "identity")
