"""Tests for detecting benchmark items, including variants that share their template. The questions are synthetic."""

import re

from tests.llm.corpus import (
    documents,
    keeps_extra_columns,
    generate_text,
    read_sample_table,
)
from tillworks.llm import decontamination, queries
from tillworks.llm.templates import NAME, NUMBER, UNIT, WORD, Canonicaliser
from tillworks.operators.frames import literal_rows

QUESTION_TEMPLATE = "{} walks {} to meet {} and pays {} for lunch, then {} walks {} back home with {} friends."
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "5 miles", "Ann", "$12", "Tom", "5 miles", "3"
)
SHORT_QUESTION = "what colour has a ripe banana?"


def benchmark(spark, rows):
    return literal_rows(spark, rows, "item_id long, text string")


def test_numbers_names_and_units_become_placeholders():
    literal, template = Canonicaliser().forms(
        ["If Mary Ann ran twenty-one km, 1,200.5m or a mile for €3 OK", "", "Al"]
    )
    expected_kinds = [
        WORD,
        NAME,
        WORD,
        NUMBER,
        UNIT,
        NUMBER,
        UNIT,
        WORD,
        WORD,
        WORD,
        WORD,
        UNIT,
        NUMBER,
        WORD,
        NAME,
    ]
    assert template.kinds.tolist() == expected_kinds and template.rows.tolist() == [
        0
    ] * 14 + [2]
    assert (template.first_word[1], template.end_word[1], len(literal.rows)) == (
        1,
        3,
        17,
    )
    assert all(len(form.rows) == 0 for form in Canonicaliser().forms(["", "..."]))


def test_flags_sample_documents_with_13_gram_overlap(spark, sample_folder):
    def extract_ngrams(text):
        words = re.findall(r"[^\W\d_]+|\d+", text.casefold())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item["text"])
            for item in read_sample_table(sample_folder, "benchmark")
        )
    )
    expected = {
        doc["doc_id"]: bool(extract_ngrams(doc["text"]) & benchmark_ngrams)
        for doc in read_sample_table(sample_folder, "documents")
    }
    flags_df = queries.benchmark_contamination(spark, sample_folder).select(
        "doc_id", "contaminated"
    )
    assert dict(flags_df.collect()) == expected and any(expected.values())


def test_flags_reparameterised_items_only_if_slots_are_consistent(spark):
    variant = QUESTION_TEMPLATE.format(
        "Mary Jo", "7.5 km", "Li", "€9", "Mary Jo", "7.5 km", "twenty-two"
    )
    texts = {
        1: f"{generate_text(1, 40_000)} {ORIGINAL_QUESTION}",
        2: ORIGINAL_QUESTION.upper().replace(" ", "!!\n"),
        3: ORIGINAL_QUESTION.title(),
        4: f"{generate_text(2)} {variant} {generate_text(3)}",
        5: f"{variant} so {QUESTION_TEMPLATE.format('Al', '1 yard', 'Bo', '$2', 'Al', '1 yard', '4')}",
        6: f"{generate_text(4)} {SHORT_QUESTION}",
        7: QUESTION_TEMPLATE.format("Bob", "2 km", "Li", "€9", "Joe", "2 km", "6"),
        8: QUESTION_TEMPLATE.format("Bob", "2 km", "Bob", "€9", "Bob", "2 km", "6"),
        9: QUESTION_TEMPLATE.format("Bob", "2 km", "Li", "€9", "Bob", "4 km", "6"),
        10: " ".join(ORIGINAL_QUESTION.split()[:8]),
        11: "yes or no " + ", ".join(map(str, range(50, 90))),
    }
    items = [
        (3, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (None, SHORT_QUESTION),
        (4, None),
        (5, "yes or no"),
        (6, "1, 2, 3, 4, 5, 6, 7, 8, 9"),
    ]
    rows = decontamination.flag_contaminated(
        documents(spark, texts.items()), benchmark(spark, items)
    ).collect()
    assert len(rows) == len(texts)
    assert {
        row.doc_id: (row.item_id, row.coverage, row.reparameterised)
        for row in rows
        if row.contaminated
    } == {
        **dict.fromkeys([1, 2, 3], (1, 1.0, False)),
        **dict.fromkeys([4, 5], (1, 1.0, True)),
        6: (None, 1.0, False),
    }


def test_drops_heavily_duplicated_item_and_keeps_clean_edge_case_rows(
    spark, as_if_large
):
    clean_rows = [
        (1, None, None, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (100, "reused id"),
    ]
    contaminated_rows = [
        (n, f"{generate_text(n, 5)} {ORIGINAL_QUESTION}") for n in range(100, 200)
    ] + [(None, ORIGINAL_QUESTION)]
    decontaminated_df = decontamination.drop_contaminated(
        documents(spark, clean_rows + contaminated_rows),
        benchmark(spark, [(1, ORIGINAL_QUESTION)]),
    )
    rows = decontaminated_df.collect()
    assert sorted((row[:2] for row in rows), key=str) == sorted(
        (row[:2] for row in clean_rows), key=str
    )
    assert keeps_extra_columns(rows[0])


def test_shared_passage_does_not_cause_join_explosion(spark, as_if_large, monkeypatch):
    match_counts = []
    original_align = decontamination._consistent_alignments

    def count_and_align(matches_df):
        match_counts.append(matches_df.count())
        return original_align(matches_df)

    monkeypatch.setattr(decontamination, "_consistent_alignments", count_and_align)
    shared_passage = generate_text(0, 13)
    items = [(n, f"{shared_passage} {generate_text(1000 + n, 12)}") for n in range(150)]
    texts = [
        (n, f"{generate_text(n, n)} {shared_passage} so {generate_text(2000 + n, 5)}")
        for n in range(1, 300)
    ] + [(300, items[7][1])]
    flags_df = decontamination.flag_contaminated(
        documents(spark, texts), benchmark(spark, items)
    )
    actual = {
        row.doc_id: (row.n_items, row.item_id, row.matched_words)
        for row in flags_df.collect()
    }
    assert actual == {**dict.fromkeys(range(1, 300), (150, 0, 13)), 300: (150, 7, 25)}
    assert sum(match_counts) < len(items) * len(texts) / 10


def test_empty_tables_flag_nothing(spark):
    flags_df = decontamination.flag_contaminated(
        documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark, [])
    )
    assert [row.contaminated for row in flags_df.collect()] == [False]
    assert (
        decontamination.flag_contaminated(
            documents(spark, []), benchmark(spark, [(1, ORIGINAL_QUESTION)])
        ).collect()
        == []
    )
