"""Tests that PII rules match reference regexes and bootstrapped patterns find more. All personal data is synthetic."""

import hashlib
import random
import re

from tests.llm.corpus import (
    documents,
    keeps_extra_columns,
    generate_text,
    read_sample_table,
)
from tillworks.llm import pii, queries


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(match):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_sample_spans_match_reference_regexes(spark, sample_folder):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_folder).collect()
    }
    docs = read_sample_table(sample_folder, "documents")
    assert len(rows_by_id) == len(docs)
    for doc in docs:
        row, spans = rows_by_id[doc["doc_id"]], base_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            [s[0] for s in spans].count(k) for k in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("secret")
        ] == serialized_spans


def test_rules_match_reference_regexes_on_fuzzed_text(spark):
    rng = random.Random(0)
    fragments = [
        "4111 1111 1111 1111",
        "a@b.c",
        "1.2.3.4",
        "+1 (555) 010-9999",
        "0255",
        "256",
        "7",
        *"@.+-_ x😀\n",
    ]
    texts = ["".join(rng.choices(fragments, k=10)) for _ in range(1500)]
    rows = pii.find_personal_data(
        documents(spark, enumerate(texts)), iterations=0
    ).collect()
    assert [[span[:3] for span in row.spans] for row in sorted(rows)] == list(
        map(base_spans, texts)
    )


def test_patterns_bootstrapped_from_seeds_detect_unseen_identifiers(spark):
    texts = [f"ring me on +44 20 7946 {n:04d}" for n in range(120)]
    texts += [f"ring me on 555-{n:04d}" for n in range(30)] + [
        f"Fax: 555-{n:04d}" for n in range(30)
    ]
    texts += ["Fax: (020) 7946 0000", "unrelated 555-0001"]
    unrelated_texts = [f"order number 777-{n:04d}" for n in range(40)] + [
        "order number +44 20 7946 0001"
    ] * 50
    rows = pii.find_personal_data(
        documents(spark, enumerate(texts + unrelated_texts))
    ).collect()

    spans_by_doc = {
        row.doc_id: [
            (span.kind, span.start, span.end, span.iteration) for span in row.spans
        ]
        for row in rows
    }
    assert (spans_by_doc[0], spans_by_doc[120]) == (
        [("phone", 11, 27, 0)],
        [("phone", 11, 19, 1)],
    )
    assert (spans_by_doc[180], spans_by_doc[181]) == (
        [("phone", 5, 20, 2)],
        [("phone", 10, 18, 1)],
    )
    assert not any(spans_by_doc[doc_id] for doc_id in range(182, 222))


def test_redacts_edge_case_rows_without_udfs(spark):
    long_text = (
        f"{generate_text(1, 20_000)} {'a' * 200_000} {'1 ' * 100_000}{'9.' * 50_000} "
    )
    rows = [
        (1, None, None, None),
        (2, ""),
        (None, "😀 1.2.3.4@b.c, password=hunter2hunter2"),
    ]
    docs = documents(spark, rows + [(3, "x@y.z!")] * 2 + [(4, f"@ {long_text}x@y.z")])
    redacted_rows = pii.redact_personal_data(
        docs, [pii.RULES[0], *pii.RULES[2:]], iterations=1
    ).collect()
    expected = [
        None,
        "",
        "😀 <EMAIL>, password=<SECRET>",
        f"@ {long_text}<EMAIL>",
        "<EMAIL>!",
        "<EMAIL>!",
    ]
    assert sorted((row.text for row in redacted_rows), key=str) == sorted(
        expected, key=str
    )
    assert keeps_extra_columns(redacted_rows[0])
    assert not re.search(
        "Python|Arrow|Pandas",
        pii.find_mentions(docs)._jdf.queryExecution().executedPlan().toString(),
    )


def test_empty_input_returns_no_spans(spark):
    assert pii.find_personal_data(documents(spark, [])).collect() == []
