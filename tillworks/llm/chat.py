"""Format conversations as training windows with a token budget and a loss mask, using only built-in functions.

Prefix sums of token counts assign each turn to a fixed-width token range (``cell``), and the turns that start in
the same cell form a window. A window begins with the conversation's system turn and repeats the preceding turns
as history. The loss mask covers only the window's own (non-repeated) assistant turns, so each is trained on once.
No step holds more than one cell of a conversation at a time.

Turns are shuffled once, by conversation and turn-number bucket (``section``). Only conversations that span several
buckets are shuffled again, because their cells may cross bucket boundaries.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillworks.llm.columns import count_matches, let, integer_divide, text_or_empty
from tillworks.operators.frames import union_all

MAX_WINDOW_TOKENS = 1024
MAX_HISTORY_TOKENS = 256

# Chat template: the window prefix and each role's opening and closing markers. Other roles are written by name.
BOS_TOKEN = "<s>"
END = "</s>"
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ASST]", END),
}
ROLE_MARKERS = ("[ROLE]", "[/ROLE]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    *ROLE_MARKERS,
    *(marker for pair in MARKERS.values() for marker in pair),
)

_MARKER_TOKENS = 2
_TURNS_PER_BUCKET = 1024


def _build_regex_alternation(strings) -> str:
    return "|".join(map(re.escape, strings))


_CONTROL_SUFFIX_PATTERN = (
    rf"(\\*+(?:{_build_regex_alternation(control[1:] for control in CONTROL_STRINGS)}))"
)
_CUSTOM_ROLE_PATTERN = "(.*?)".join(map(re.escape, ROLE_MARKERS))
_OPENERS, _CLOSERS = map(_build_regex_alternation, zip(*MARKERS.values()))
_TURN_PATTERN = f"(?s)({_OPENERS}|{_CUSTOM_ROLE_PATTERN})(.*?)(?:{_CLOSERS})"


def escape(text: Column) -> Column:
    """Insert a backslash after the first character of each control string, including already escaped ones."""
    return regexp_replace(text, rf"([<\[]){_CONTROL_SUFFIX_PATTERN}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"([<\[])\\{_CONTROL_SUFFIX_PATTERN}", "$1$2")


def estimate_token_count(text: Column) -> Column:
    """Count one token per run of up to eight letters or digits, and one per other non-whitespace character."""
    return count_matches(text, r"[\p{L}\p{N}]{1,8}|\S")


def format_conversations(
    turns: DataFrame,
    budget: int = MAX_WINDOW_TOKENS,
    history: int = MAX_HISTORY_TOKENS,
    tokens: Column | None = None,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as one row per window.

    The output columns are ``conv_id``; ``position``, the token offset of the window's first own turn; the
    formatted ``text``; ``loss_spans`` in code points, end exclusive; ``n_repeated``, the number of leading
    context-only turns; ``n_tokens``; and ``is_last``, true for a conversation's final window. ``tokens`` is the
    token count of a turn's text and defaults to :func:`estimate_token_count`.

    A window repeats at most ``history`` tokens in addition to the system turn, which is the conversation's first
    turn if its role is ``system``. Turns are never split: one that does not fit gets a separate window, flagged
    ``over_budget``.

    Null texts and roles are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns
    are ignored.
    """
    return union_all(
        df.drop("piece")
        for df in format_conversations_by_length(turns, budget, history, tokens)
    )


def format_conversations_by_length(
    turns: DataFrame,
    budget: int = MAX_WINDOW_TOKENS,
    history: int = MAX_HISTORY_TOKENS,
    tokens: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`format_conversations` windows of single-bucket and multi-bucket conversations separately.

    An extra column, ``piece``, identifies the conversation. The first DataFrame is still partitioned by it, so it
    can be aggregated per conversation without shuffling the texts again. A union would lose that partitioning.
    """
    if not 0 <= history < budget:
        raise ValueError("the history must be shorter than the budget")
    turns_with_offsets = _with_prefix_sums(_with_token_counts(turns, tokens))

    available_tokens = greatest(budget - 1 - zeroifnull("system.tokens"), lit(1))
    lookback = least(lit(history), integer_divide(available_tokens, 2))

    def get_cell(offset: Column) -> Column:
        """Return the cell index of a token offset. The first cell has no history, so it gets all available tokens."""
        return integer_divide(
            greatest(offset - lookback, lit(0)), available_tokens - lookback
        )

    start = col("start")
    end = col("start") + col("tokens")
    is_system_turn = col("start") < 0
    # Each cell needs the system turn only once, so attach it to the cell's last turn.
    is_last_in_cell = (col("cell") == get_cell(start)) & (
        (get_cell(end) > get_cell(start)) | (end == col("total"))
    )
    cell_turns = turns_with_offsets.withColumn(
        "cell", explode(sequence(get_cell(start), get_cell(start + lookback)))
    ).select(
        "piece",
        "n_sections",
        "cell",
        "total",
        available_tokens.alias("room"),
        lookback.alias("reach"),
        when(is_last_in_cell, col("system")).alias("system"),
        when(
            ~is_system_turn, _build_turn_struct(own=col("cell") == get_cell(start))
        ).alias("turn"),
    )
    multi_bucket_turns = cell_turns.filter("n_sections > 1").withColumn(
        "piece", struct("piece.conv_id")
    )
    return _build_windows(cell_turns.filter("n_sections = 1"), budget), _build_windows(
        multi_bucket_turns, budget
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted window into structs of ``role`` and ``text``, reversing the chat template."""

    def parse_turn(formatted_turn: Column) -> Column:
        opener, custom_role, body = (
            regexp_extract(formatted_turn, _TURN_PATTERN, group) for group in (1, 2, 3)
        )
        role_cases = (
            when(opener == markers[0], role) for role, markers in MARKERS.items()
        )
        return struct(
            coalesce(*role_cases, unescape(custom_role)).alias("role"),
            unescape(body).alias("text"),
        )

    return transform(regexp_extract_all(text, lit(_TURN_PATTERN), 0), parse_turn)


def extract_loss_span_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span in a window."""
    return transform(
        loss_spans,
        lambda span: unescape(
            text.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _with_token_counts(turns: DataFrame, tokens: Column | None) -> DataFrame:
    token_count = (
        estimate_token_count(escape(text_or_empty()))
        if tokens is None
        else greatest(tokens, lit(0))
    )
    bucket = coalesce(integer_divide(col("turn"), _TURNS_PER_BUCKET), lit(2**63 - 1))
    return turns.select(
        struct("conv_id", bucket.alias("section")).alias("piece"),
        col("turn").cast("long"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        (token_count.cast("long") + _MARKER_TOKENS).alias("tokens"),
    )


def _with_prefix_sums(turns: DataFrame) -> DataFrame:
    """Add the conversation's ``system`` turn, plus the ``start`` offset and ``total`` tokens excluding that turn."""
    system_text = when(col("role") == "system", col("text")).alias("text")
    bucket_stats = turns.groupBy("piece").agg(
        F.sum("tokens").alias("tokens"),
        F.min(struct("turn", "role", system_text, "tokens")).alias("first"),
    )
    running_window = Window.partitionBy("piece.conv_id").orderBy("piece.section")
    conversation_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_turn = F.first("first").over(conversation_window)
    bucket_offsets = bucket_stats.select(
        "piece",
        (F.sum("tokens").over(running_window) - col("tokens")).alias("shift"),
        F.sum("tokens").over(conversation_window).alias("total"),
        count("*").over(conversation_window).alias("n_sections"),
        when(first_turn["role"] == "system", first_turn).alias("system"),
    )

    bucket_window = Window.partitionBy("piece").orderBy(
        "turn", "role", "text", "tokens"
    )
    local_offset = zeroifnull(
        F.sum("tokens").over(bucket_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    joined = turns.withColumn("within", local_offset).join(bucket_offsets, "piece")
    system_tokens = zeroifnull("system.tokens")
    sums = {
        "start": col("shift") + col("within") - system_tokens,
        "total": col("total") - system_tokens,
    }
    return joined.withColumns({"conv_id": col("piece.conv_id"), **sums})


def _build_windows(cell_turns: DataFrame, budget: int) -> DataFrame:
    """Group turns by cell and render the windows. Input already partitioned by ``piece`` is not shuffled again."""
    cells = cell_turns.groupBy("piece", "cell", "total", "room", "reach").agg(
        sort_array(collect_list("turn")).alias("turns"),
        collect_list("system").alias("system"),
    )
    spans = cells.withColumn(
        "span",
        explode(let(F.filter("turns", lambda turn: turn["own"]), _split_into_spans)),
    )
    is_last = (col("span.end") == col("total")).alias("is_last")
    windows = spans.select(
        "piece",
        "piece.conv_id",
        inline(array(let(_select_window_turns(), _render_window))),
        is_last,
    )
    return windows.withColumn("over_budget", col("n_tokens") > budget)


def _build_turn_struct(own: Column) -> Column:
    return struct("start", "tokens", "role", "text", own.alias("own"))


def _split_into_spans(own: Column) -> Column:
    """Return one span per cell, or two if its last turn overflows the budget. A lone system turn gets an empty span."""

    def build_span(start: Column, end: Column) -> Column:
        return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))

    first, last = own[0], element_at(own, -1)
    end = last["start"] + last["tokens"]
    return (
        when(size(own) == 0, array_repeat(build_span(lit(0), lit(0)), size("system")))
        .when(
            (size(own) == 1) | (end - first["start"] <= col("room")),
            array(build_span(first["start"], end)),
        )
        .otherwise(
            array(
                build_span(first["start"], last["start"]),
                build_span(last["start"], end),
            )
        )
    )


def _select_window_turns() -> Column:
    """Select the system turn, the history that fits both the history limit and the budget, and the span's turns."""
    start = col("span.start")
    end = col("span.end")
    history_start = least(start, greatest(start - col("reach"), end - col("room")))

    def build_system_turn(system: Column) -> Column:
        fields = (system[name].alias(name) for name in ("tokens", "role", "text"))
        return struct(
            (-system["tokens"]).alias("start"), *fields, (start == 0).alias("own")
        )

    selected_turns = F.filter(
        "turns", lambda turn: (turn["start"] >= history_start) & (turn["start"] < end)
    )
    flagged_turns = transform(
        selected_turns, lambda turn: turn.withField("own", turn["start"] >= start)
    )
    return concat(transform("system", build_system_turn), flagged_turns)


def _render_window(turns: Column) -> Column:
    def render_turn(turn: Column) -> Column:
        role, body = turn["role"], escape(turn["text"])
        role_cases = (
            when(role == name, concat(lit(opener), body, lit(closer)))
            for name, (opener, closer) in MARKERS.items()
        )
        fallback = concat(
            lit(ROLE_MARKERS[0]), escape(role), lit(ROLE_MARKERS[1]), body, lit(END)
        )
        return struct(
            coalesce(*role_cases, fallback).alias("text"),
            (turn["own"] & (role == "assistant")).alias("target"),
        )

    def update_loss_mask(mask: Column, rendered_turn: Column) -> Column:
        opener_length, closer_length = map(len, MARKERS["assistant"])
        length = mask["length"] + F.length(rendered_turn["text"])
        span = struct(
            (mask["length"] + opener_length).alias("start"),
            (length - closer_length).alias("end"),
        )
        spans = when(
            rendered_turn["target"], array_append(mask["spans"], span)
        ).otherwise(mask["spans"])
        return struct(length.alias("length"), spans.alias("spans"))

    def sum_tokens(tokens: Column) -> Column:
        return aggregate(tokens, lit(0).cast("long"), lambda acc, x: acc + x)

    def build_window_struct(rendered_turns: Column) -> Column:
        empty_spans = array().cast("array<struct<start: int, end: int>>")
        mask = aggregate(
            rendered_turns,
            struct(lit(len(BOS_TOKEN)).alias("length"), empty_spans.alias("spans")),
            update_loss_mask,
        )
        position = when(
            col("span.start") > 0, col("span.start") + sum_tokens(col("system.tokens"))
        ).otherwise(0)
        return struct(
            position.alias("position"),
            concat(lit(BOS_TOKEN), array_join(rendered_turns["text"], "")).alias(
                "text"
            ),
            mask["spans"].alias("loss_spans"),
            size(F.filter(turns, lambda turn: ~turn["own"])).alias("n_repeated"),
            (sum_tokens(turns["tokens"]) + 1).alias("n_tokens"),
        )

    return let(transform(turns, render_turn), build_window_struct)
