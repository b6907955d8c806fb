"""Quality filters with adaptive thresholds per language and source. Uses only built-in Spark functions.

Baselines vary: code is full of symbols, and German words are long. Each ratio therefore gets a quantile sketch per
language and source, and a document is dropped if it falls far outside its group's interquartile range (IQR).
Unlike a percentile cutoff, IQR outlier detection rejects nothing from an entirely clean source.

The text is scanned twice, to build the sketches and to apply the rules. It is shuffled only if the thresholds
table, one row per language and source, exceeds Spark's broadcast threshold; skewed sources are then salted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillworks.llm import sketches
from tillworks.llm.columns import (
    WORD_PATTERN,
    count_matches,
    let,
    evaluate_once,
    text_or_empty,
    words,
)
from tillworks.llm.frames import pack_rows, stored, unpack_rows
from tillworks.operators.joins import skew_join

SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

IQR_MULTIPLIER = 3.0
MIN_GROUP_SIZE = 30

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRule:
    """Rule on the ratio of two counts. ``least_spread`` is a minimum IQR, since a group's values are often identical."""

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def ratio(self) -> Column:
        return try_divide(self.count, self.per)


RULES = (
    QualityRule(
        "word_length", "word_chars", "n_words", least_spread=0.75, two_sided=True
    ),
    QualityRule("symbols", "n_symbols", "n_words", least_spread=0.05),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.15),
    QualityRule("capitals", "n_capitals", "word_chars", least_spread=0.1),
)


def sketch_ratios(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``rule`` from documents with at least ``MIN_WORDS`` words.

    Sketches from multiple corpora can be stored, unioned and passed to :func:`fit_thresholds` together.
    """
    doc_counts = docs.select(
        "lang", "source", evaluate_once(**_compute_basic_counts(text_or_empty()))
    ).filter(col("n_words") >= MIN_WORDS)
    ratios = doc_counts.select(
        "lang", "source", *(rule.ratio().alias(rule.name) for rule in rules)
    )
    values = ratios.unpivot(["lang", "source"], None, "rule", "value")
    return sketches.build_sketches(values, ["lang", "source", "rule"], "value")


def fit_thresholds(
    ratio_sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return a ``limits`` map from rule name to ``low`` and ``high`` thresholds for each ``lang`` and ``source``.

    Thresholds lie ``iqr_multiplier`` IQRs beyond the quartiles. A group with fewer than ``min_group_size``
    documents falls back to its language's merged sketch, or to the corpus-wide sketch if that is also too small.
    """
    keyed = ratio_sketches.withColumns(
        {"own": struct("lang", "source", "rule"), "language": struct("lang", "rule")}
    )

    def estimate_quartiles(level: str) -> DataFrame:
        estimates = sketches.estimate_quantiles(
            sketches.merge(keyed, [level]), [level], {"lower": 0.25, "upper": 0.75}
        )
        return estimates.select(
            level, struct("count", "lower", "upper").alias(f"of_{level}")
        )

    level_stats = (
        estimate_quartiles("own")
        .select("own.*", "of_own")
        .withColumn("language", struct("lang", "rule"))
    )
    level_stats = level_stats.join(estimate_quartiles("language"), "language").join(
        estimate_quartiles("rule"), "rule"
    )
    eligible_stats = (
        when(col(level)["count"] >= min_group_size, col(level))
        for level in ("of_own", "of_language")
    )
    quartiles = coalesce(*eligible_stats, "of_rule")

    def compute_limits(rule: QualityRule) -> Column:
        margin = iqr_multiplier * greatest(
            quartiles["upper"] - quartiles["lower"], lit(rule.least_spread)
        )
        low = quartiles["lower"] - margin if rule.two_sided else lit(0.0)
        return when(
            col("rule") == rule.name,
            struct(low.alias("low"), (quartiles["upper"] + margin).alias("high")),
        )

    entry = struct("rule", coalesce(*map(compute_limits, rules)))
    return level_stats.groupBy("lang", "source").agg(
        map_from_entries(collect_list(entry)).alias("limits")
    )


def evaluate_quality(
    docs: DataFrame,
    thresholds: DataFrame | None = None,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Annotate each row with its counts, the ``base_failed`` and ``kept`` flags, and its ``broken_rules``.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts words
    covered by repeated 5-grams. Regardless of its group's thresholds, a document fails if it has fewer than ten
    words (including null or empty text) or if repeated 5-grams cover more than 20% of its words.

    Thresholds are fitted to ``docs`` unless provided; a group without thresholds passes all adaptive rules. A null
    language or source forms its own group. Duplicate rows are counted and preserved. Thresholds are inclusive.
    Output columns overwrite existing columns of the same name.
    """
    return unpack_rows(
        _apply_quality_rules(docs, thresholds, rules),
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "broken_rules",
    )


def drop_low_quality(
    docs: DataFrame,
    thresholds: DataFrame | None = None,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their columns unchanged."""
    return unpack_rows(_apply_quality_rules(docs, thresholds, rules).filter("kept"))


def _apply_quality_rules(
    docs: DataFrame, thresholds: DataFrame | None, rules: Sequence[QualityRule]
) -> DataFrame:
    if thresholds is None:
        thresholds = stored(fit_thresholds(stored(sketch_ratios(docs, rules)), rules))
    group_key = struct("lang", "source")
    limits = thresholds.select(group_key.alias("peers"), "limits")
    rows = skew_join(
        pack_rows(docs, peers=group_key),
        limits,
        "peers",
        "left",
        spread_by=["row.doc_id", "row.text"],
    )

    text = text_or_empty("row.text")
    doc_counts = rows.select(
        "row",
        "limits",
        evaluate_once(
            **_compute_basic_counts(text),
            n_repeat_words=let(words(text), _count_repeated_words),
        ),
    )

    def flag_violation(rule: QualityRule) -> Column:
        bounds = col("limits")[rule.name]
        return when(~rule.ratio().between(bounds["low"], bounds["high"]), rule.name)

    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    result_cols = {
        "base_failed": (col("n_words") < MIN_WORDS) | is_repetitive,
        "broken_rules": concat_ws(",", *map(flag_violation, rules)),
    }
    return doc_counts.withColumns(result_cols).withColumn(
        "kept", ~col("base_failed") & (col("broken_rules") == "")
    )


def _compute_basic_counts(text: Column) -> dict[str, Column]:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words(text)),
        "word_chars": length(array_join(words(text), "")),
        "n_symbols": count_matches(text, SYMBOL_PATTERN),
        "n_capitals": count_matches(text, r"\p{Lu}"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _count_repeated_words(text_words: Column) -> Column:
    """Count words covered by repeated n-grams, skipping the sort in the common case where all hashes are distinct."""
    n_ngrams = size(text_words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(0), n_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [text_words[start + offset] for offset in range(REPEAT_WINDOW)]

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    n_covered = let(
        let(sort_array(ngrams), _find_repeated_window_starts), _count_covered_words
    )
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(n_covered)
        .cast("long")
    )


def _find_repeated_window_starts(in_order: Column) -> Column:
    def has_adjacent_duplicate(ngram: Column, i: Column) -> Column:
        return ngram["words"].isin(
            get(in_order, i - 1)["words"], get(in_order, i + 1)["words"]
        )

    return sort_array(F.filter(in_order, has_adjacent_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
