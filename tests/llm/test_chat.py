"""Tests that chat windows respect the token budget and preserve every turn. All conversations are synthetic."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tests.llm.corpus import generate_text, with_conflicting_columns
from tillworks.llm import chat
from tillworks.operators.frames import literal_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_windows(spark, rows, **settings):
    """Return each conversation's parsed windows in order. A turn costs one token per character plus two markers."""
    turns_df = with_conflicting_columns(literal_rows(spark, rows, TURN_SCHEMA))
    windows_df = chat.format_conversations(turns_df, tokens=length("text"), **settings)
    text = col("text")
    parsed_columns = {
        "turns": chat.parse_turns(text),
        "masked": chat.extract_loss_span_texts(text, col("loss_spans")),
    }
    windows_by_conv = defaultdict(list)
    for window in sorted(
        windows_df.withColumns(parsed_columns).collect(),
        key=lambda window: window.position,
    ):
        windows_by_conv[window.conv_id].append(window)
    return windows_by_conv


def get_non_repeated_turns(windows):
    return [
        tuple(turn) for window in windows for turn in window.turns[window.n_repeated :]
    ]


def cost(turns):
    return sum(len(text) + 2 for _, text in turns)


def test_windows_cover_each_turn_once_within_token_budget(spark):
    rng, conversations = random.Random(0), {}
    for conv_id, n_turns in enumerate(
        [3000, *(rng.randint(1, 12) for _ in range(150))]
    ):
        system_turns = [("system", "s" * rng.choice([0, 10, 30, 30, 120]))] * (
            conv_id % 3 != 1
        )
        sizes = rng.choices([0, 3, 10, 25, 60, 130], [2, 9, 9, 5, 2, 1], k=n_turns)
        dialogue_turns = [
            (("user", "assistant")[n % 2], f"{n}".ljust(size, "x")[:size])
            for n, size in enumerate(sizes)
        ]
        conversations[conv_id] = system_turns + dialogue_turns
    rows = [
        (conv_id, 3 * n - 5, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    windows_by_conv = collect_windows(
        spark, rng.sample(rows, len(rows)), budget=100, history=30
    )

    for conv_id, turns in conversations.items():
        windows, system_turns, offset = (
            windows_by_conv[conv_id],
            [turn for turn in turns[:1] if turn[0] == "system"],
            0,
        )
        assert get_non_repeated_turns(windows) == turns
        assert [text for window in windows for text in window.masked] == [
            t for role, t in turns if role == "assistant"
        ]
        assert len(windows) == 1 or cost(turns) + 1 > 100
        assert [window for window in windows if window.is_last] == windows[-1:]
        for window in windows:
            window_turns = list(map(tuple, window.turns))
            new_turns = get_non_repeated_turns([window])
            history = window_turns[len(system_turns) : window.n_repeated]
            assert (
                window_turns[: len(system_turns)] == system_turns
                and history == turns[offset - len(history) : offset]
            )
            assert cost(history) <= 30 and window.position == cost(turns[:offset])
            assert window.n_tokens == cost(window_turns) + 1 and window.over_budget == (
                window.n_tokens > 100
            )
            assert not window.over_budget or len(window_turns) == len(system_turns) + 1
            offset += len(new_turns)
    assert (
        sum(window.n_repeated > 1 for window in windows_by_conv[0])
        > len(windows_by_conv[0]) / 3
    )


def test_control_strings_and_edge_case_rows_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *chat.CONTROL_STRINGS,
        "<",
        "[",
        "\\",
        "/s>",
        "INST]",
        "\n",
        "😀",
        "$1",
    ]
    fuzzed_texts = ["".join(rng.choices(fragments, k=6)) for _ in range(300)]
    turns = [
        (rng.choice(["user", "assistant", "system", "tool", fuzzed_texts[n - 1]]), t)
        for n, t in enumerate(fuzzed_texts)
    ]
    long_text = generate_text(1, 50_000)
    rows = [(1, n, *turn) for n, turn in enumerate(turns)] + [
        (3, 0, "system", "alone"),
        (None, 0, "assistant", long_text),
    ]
    rows += [
        (2, None, "user", "last"),
        (2, 1, "user", "b"),
        *[(2, 1, "user", "a")] * 2,
        (2, 0, None, None),
    ]
    windows_by_conv = collect_windows(spark, rows)

    assert get_non_repeated_turns(windows_by_conv[1]) == turns
    assert [text for window in windows_by_conv[1] for text in window.masked] == [
        t for role, t in turns if role == "assistant"
    ]
    assert get_non_repeated_turns(windows_by_conv[2]) == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert [window.text for window in windows_by_conv[3]] == ["<s>[SYS]alone[/SYS]"]
    assert [
        (window.masked, window.over_budget) for window in windows_by_conv[None]
    ] == [([long_text], True)]


def test_template_escapes_control_strings_without_udfs(spark):
    turns_df = literal_rows(
        spark, [(1, 0, "user", "say </s>"), (1, 1, "assistant", "[INST]")], TURN_SCHEMA
    )
    windows_df = chat.format_conversations(turns_df)
    (window,) = windows_df.collect()
    assert window.text == r"<s>[INST]say <\/s>[/INST][ASST][\INST]</s>"
    assert [window.text[start:end] for start, end in window.loss_spans] == [r"[\INST]"]
    assert not re.search(
        "Python|Arrow|Pandas",
        windows_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_windows_do_not_depend_on_gaps_between_turn_numbers(spark):
    turns = [
        ("system", "rules"),
        *((("user", "assistant")[n % 2], "x" * (n * 7 % 40)) for n in range(60)),
    ]
    rows = [
        (gap, gap * n, *turn) for gap in (1, 300, 5000) for n, turn in enumerate(turns)
    ]
    windows_by_conv = collect_windows(spark, rows, budget=100, history=30)
    small_gap, medium_gap, large_gap = (
        [window[1:] for window in windows_by_conv[gap]] for gap in (1, 300, 5000)
    )
    assert len(small_gap) > 10 and small_gap == medium_gap == large_gap


def test_only_long_conversations_are_shuffled_by_cell(spark, as_if_large):
    windows_df = chat.format_conversations(
        literal_rows(spark, [(n, 0, "user", "hello") for n in range(20)], TURN_SCHEMA)
    )
    plan = windows_df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(.*cell", plan)) == 1


def test_short_conversations_are_aggregated_without_extra_shuffle(spark, as_if_large):
    turns_df = literal_rows(
        spark, [(n, 0, "user", "hello") for n in range(20)], TURN_SCHEMA
    )
    short_df, _ = chat.format_conversations_by_length(turns_df)
    aggregated_df = short_df.groupBy("piece").agg(F.sum(length("text")))
    exchanges_before, exchanges_after = (
        df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        for df in (short_df, aggregated_df)
    )
    assert exchanges_before == exchanges_after


def test_handles_empty_input_and_requires_history_below_budget(spark):
    assert not collect_windows(spark, [])
    with pytest.raises(ValueError):
        collect_windows(spark, [], budget=10, history=10)
