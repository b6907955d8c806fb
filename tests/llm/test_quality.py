"""Quality counts match a plain Python reference, and thresholds adapt to each peer group."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    keeps_extra_columns,
    generate_text,
    read_sample_table,
)
from tillworks.llm import quality, queries, sketches
from tillworks.operators.frames import literal_rows


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 10 or 100 * repeated_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated_words,
        failed,
    )


def get_quality_counts(row):
    return tuple(row[name] for name in (*quality.COUNT_COLUMNS, "base_failed"))


def test_sample_counts_match_reference_and_verdicts_match_labels(spark, sample_folder):
    verdicts_df = queries.quality_verdicts(spark, sample_folder)
    rows = {row.doc_id: row for row in verdicts_df.collect()}
    expected = {
        doc["doc_id"]: counts(doc["text"])
        for doc in read_sample_table(sample_folder, "documents")
    }
    assert {doc_id: get_quality_counts(row) for doc_id, row in rows.items()} == expected

    labels = read_sample_table(sample_folder, "labels")
    keep_rates = [
        np.mean([rows[row["doc_id"]].kept for row in labels if row["quality"] == label])
        for label in (0, 1)
    ]
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.95
    assert not re.search(
        "Python|Arrow|Pandas",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_edge_case_text_counts_match_reference(spark):
    texts = [
        None,
        "",
        " \n\n ",
        "a a a a a",
        "a a a a a a",
        "x\n \n \nx\r\nx\n",
        "😀 é <|> \x0b\x1c",
    ]
    texts += [
        "a b c d e X a b c d e " + generate_text(1, 39),
        "a b c d e X a b c d e " + generate_text(1, 38),
        generate_text(2, 30_000) * 2,
    ]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)] + [
        (None, generate_text(3))
    ] * 2
    evaluated = quality.evaluate_quality(
        documents(spark, rows).selectExpr("*", "'old' AS KEPT")
    ).collect()
    assert len(evaluated) == len(rows) and "KEPT" not in evaluated[0]
    for row in evaluated:
        assert (
            get_quality_counts(row) == counts(row.text)
            and row.kept == (not row.base_failed)
            and keeps_extra_columns(row)
        )


def test_thresholds_adapt_to_peer_group_with_skewed_source(spark, as_if_large):
    def generate_code(seed):
        return generate_text(seed).replace(" ", "<> ")

    rows = [(n, generate_text(n), "en", "web") for n in range(300)] + [
        (n, generate_code(n), "en", None) for n in range(300, 340)
    ]
    outliers = [
        (900, generate_code(900), "en", "web"),
        (901, generate_text(901).upper(), "en", "web"),
    ]
    small_group_rows = [
        (902, generate_code(902), "en", "tiny"),
        (903, generate_code(903), "xx", "tiny"),
    ]
    retained = quality.drop_low_quality(
        documents(spark, rows + outliers + small_group_rows)
    ).collect()
    assert sorted(row.doc_id for row in retained) == list(
        range(340)
    ) and keeps_extra_columns(retained[0])


def test_merged_sketches_approximate_global_quantiles(spark):
    values = [0.0] * 50 + np.random.default_rng(0).lognormal(0, 3, 950).tolist()
    df = literal_rows(
        spark,
        [(1, n % 7, value) for n, value in enumerate(values)],
        "a int, b int, x double",
    )
    merged_df = sketches.merge(sketches.build_sketches(df, ["a", "b"], "x"), ["a"])
    quantiles = {"low": 0.01, "median": 0.5, "top": 1.0}
    estimates = sketches.estimate_quantiles(merged_df, ["a"], quantiles).first()
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert [estimates[name] for name in quantiles] == pytest.approx(
        exact, rel=sketches.RELATIVE_ERROR, abs=2e-6
    )


def test_empty_input_returns_no_verdicts(spark):
    assert quality.evaluate_quality(documents(spark, [])).collect() == []
