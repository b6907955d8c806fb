"""The toxicity model trains on labels, and its scores depend only on the document text."""

import zlib

import numpy as np

from tests.llm.corpus import documents, generate_text, read_sample_table
from tillworks.llm import queries, toxicity
from tillworks.operators.frames import literal_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def test_held_out_documents_are_classified_accurately(spark, sample_folder):
    rows = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, sample_folder).collect()
    }
    assert len(rows) == len(read_sample_table(sample_folder, "documents"))
    for doc_id, row in rows.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)

    held_out = [
        label
        for label in read_sample_table(sample_folder, "labels")
        if rows[label["doc_id"]].held_out
    ]
    positive_rates = [
        np.mean(
            [rows[row["doc_id"]].predicted for row in held_out if row["toxic"] == n]
        )
        for n in (0, 1)
    ]
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.7


def test_score_depends_only_on_full_text(spark):
    # "grobnitz" is an insult made up for this test.
    training_rows = [
        (n, generate_text(n) + " grobnitz" * (n % 4 == 0)) for n in range(200)
    ] + [(200, None), (201, "")]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (200, 0),
        (201, None),
        (None, 1),
        (999, 1),
        (0, 0),
    ]
    model = toxicity.train_toxicity(
        documents(spark, training_rows), literal_rows(spark, labels, LABEL_SCHEMA), 160
    )

    toxic_text = generate_text(500) + "\nGROBNITZ"
    long_text = generate_text(501, 60_000)
    rows = [
        (1, toxic_text),
        (2, generate_text(500)),
        (3, None),
        (4, ""),
        (5, long_text),
        (6, long_text + " grobnitz" * 2000),
    ]
    rows += [
        (7, "grob"),
        (8, "nitz"),
        (None, toxic_text, None, None),
        (1, toxic_text),
        (9, "grob"),
    ]
    scored = toxicity.score_toxicity(documents(spark, rows), model).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows) and {
        row.doc_id for row in scored if row.predicted
    } - {7, 8, 9} == {1, 6, None}
    assert (
        scores[1] == scores[None] and scores[3] == scores[4] and scores[7] == scores[9]
    )


def test_single_class_training_returns_neutral_score(spark):
    docs_df = documents(spark, [(1, generate_text(1))])
    model = toxicity.train_toxicity(
        docs_df, literal_rows(spark, [(1, 0)], LABEL_SCHEMA)
    )
    assert list(map(tuple, toxicity.score_toxicity(docs_df, model).collect())) == [
        (1, 0.5, 0)
    ]


def test_empty_input_returns_no_scores(spark):
    docs_df = documents(spark, [])
    model = toxicity.train_toxicity(docs_df, literal_rows(spark, [], LABEL_SCHEMA))
    assert toxicity.score_toxicity(docs_df, model).collect() == []
