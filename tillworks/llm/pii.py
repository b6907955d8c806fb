"""Personal data, found by rules and by the contexts that the rules' finds reveal. Only built-in functions are used.

Strict rules find the seeds. The words around each seed, and around everything else that looks like an identifier,
are lexical patterns. Patterns and identifiers form a graph that is scored in turns, after Snowball (Agichtein and
Gravano, 2000): a pattern is trusted if its identifiers are known to be of one kind, and it then vouches for its
unknown ones, which may in turn reveal further patterns. So "call me at" leads from international phone numbers
to local ones that no rule describes.

The texts are scanned once. All later steps work on the mentions alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    format_string,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from tillworks.llm.columns import document_key, let, evaluate_once, text_or_empty
from tillworks.llm.frames import pack_rows, stored, unpack_rows
from tillworks.operators.joins import skew_join
from tillworks.sources.scratch import ScratchSpace

ITERATIONS = 3
MIN_CONFIDENCE = 0.7
# An unknown identifier may be just what is sought, so it counts less against a pattern than one of another kind.
UNKNOWN_WEIGHT = 0.25
# As if each pattern had been wrong this often, so that a few lucky matches earn no trust.
PRIOR_MISSES = 2

_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class PiiRule:
    """Leftmost, non-overlapping matches of ``pattern`` that are ``valid``. Texts without ``needs`` have none."""

    kind: str | None
    pattern: str
    valid: Callable[[Column], Column] = lambda match: lit(True)
    needs: str = ""


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (place % 2 + 1)
        return when(doubled > 9, doubled - 9).otherwise(doubled)

    terms = transform(split(reverse(_extract_digits(match)), ""), luhn_term)
    passes = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return when(length(_extract_digits(match)).between(16, 19), passes).otherwise(False)


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(8, 15)


# Look-behinds and possessive repeats change no match. They keep the search linear, and off the stack, in long runs.
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
BASE_RULES = (
    PiiRule(
        "email",
        rf"(?:(?<!{_EMAIL_LOCAL_CHARS})|\G){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    PiiRule("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    PiiRule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    PiiRule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, needs="+"),
)
# Assigned passwords, and the published formats of AWS access key ids and GitHub tokens.
SECRET_RULES = (
    PiiRule("secret", r"(?<=[Pp]assword=)[\w+/-]{8,}+", needs="assword="),
    PiiRule("secret", r"\bAKIA[0-9A-Z]{16}\b", needs="AKIA"),
    PiiRule("secret", r"\bghp_[A-Za-z0-9]{36}\b", needs="ghp_"),
)
RULES = (*BASE_RULES, *SECRET_RULES)

# What a pattern may vouch for: seven or more grouped digits, or six or more characters with a digit or an @.
_IDENTIFIER_CHARS = r"[\w@+/.-]"
_GROUPED_DIGITS = r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+"
IDENTIFIER_RULE = PiiRule(
    None,
    rf"(?<!{_IDENTIFIER_CHARS})(?=[A-Za-z_+(/.-]{{0,64}}+[0-9@])(?:{_GROUPED_DIGITS}\w*+|\w{_IDENTIFIER_CHARS}{{4,}}\w)",
)


def find_personal_data(
    docs: DataFrame,
    rules: Sequence[PiiRule] = RULES,
    iterations: int = ITERATIONS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """For each row: ``doc_id`` and its ``spans``, ordered by kind as in ``rules``, then by start.

    A span has ``kind``, ``start`` and ``end`` in code points, end exclusive, ``confidence``, and the ``iteration``
    that discovered it, which is 0 for the rules' own. Those all stay, even where kinds overlap. A discovered
    identifier is marked wherever it occurs outside them; of equally likely kinds it gets the last by name.

    A null or empty text has no spans. Patterns count distinct identifiers, so copies of a text add no evidence.
    Repeated rows and null ids each get their row.
    """
    spans = _find_spans_by_document(docs, rules, iterations, min_confidence)
    rows = docs.select(document_key().alias("key")).join(spans, "key", "left")
    return rows.select("key.doc_id", coalesce("spans", array()).alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    rules: Sequence[PiiRule] = RULES,
    iterations: int = ITERATIONS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Every row, with the spans of :func:`find_personal_data` replaced by tags such as ``<EMAIL>``.

    Overlapping spans become one tag, that of the first. Texts without spans, null ones too, stay as they are.
    """
    spans = _find_spans_by_document(docs, rules, iterations, min_confidence).select(
        "key", inline("spans")
    )
    in_order = Window.partitionBy("key").orderBy("start", desc("end"), "kind")
    since = zeroifnull(
        F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    )
    opening = when(col("start") >= col("since"), struct("since", "start", "kind"))
    by_document = spans.withColumn("since", since).groupBy("key")
    cuts = by_document.agg(
        sort_array(collect_list(opening)).alias("cuts"), F.max("end").alias("rest")
    )
    text = col("row.text")

    def up_to_tag(cut: Column) -> Column:
        return format_string(
            "%s<%S>",
            text.substr(cut["since"] + 1, cut["start"] - cut["since"]),
            cut["kind"],
        )

    redacted = concat(
        array_join(transform("cuts", up_to_tag), ""), substr(text, col("rest") + 1)
    )
    rows = pack_rows(docs, key=document_key()).join(cuts, "key", "left")
    return unpack_rows(
        rows.withColumn("row", col("row").withField("text", coalesce(redacted, text)))
    )


def find_mentions(docs: DataFrame, rules: Sequence[PiiRule] = RULES) -> DataFrame:
    """Seeds, which have a ``kind``, and other identifiers: ``key``, ``start``, ``end``, ``value``, ``patterns``.

    A mention's position is the running length of the gaps and matches before it. The rules with the same kind
    give one mention for the same span, and identifiers that overlap a seed give none.
    """
    scans = [
        _extract_rule_matches(col("text"), rule, number)
        for number, rule in enumerate([*rules, IDENTIFIER_RULE])
    ]
    texts = docs.select(evaluate_once(key=document_key(), text=text_or_empty()))
    matches = texts.select("key", inline(concat(*scans))).distinct()

    end = F.sum("advance").over(Window.partitionBy("key", "rule").orderBy("number"))
    placed = (
        matches.repartition("key")
        .withColumn("end", end)
        .withColumn("start", col("end") - length("value"))
    )
    valid = placed.filter("valid").dropDuplicates(["key", "kind", "start", "end"])

    is_seed = col("kind").isNotNull()
    document = Window.partitionBy("key")
    seeds_until = F.max(when(is_seed, col("end"))).over(document.orderBy("start"))
    seeds_from = F.min(when(is_seed, col("start"))).over(
        document.orderBy(desc("start"))
    )
    overlaps = coalesce(
        (seeds_until > col("start")) | (seeds_from < col("end")), lit(False)
    )
    mentions = valid.withColumn("overlaps", overlaps).filter(is_seed | ~col("overlaps"))
    return mentions.select(
        "key",
        "kind",
        "start",
        "end",
        "value",
        _build_context_patterns("before", "after").alias("patterns"),
    )


def discover_identifiers(
    mentions: DataFrame,
    scratch: ScratchSpace,
    iterations: int = ITERATIONS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """The ``kind``, ``confidence`` and ``iteration`` of each seed ``value`` and of each that patterns vouch for."""
    links = scratch.keep(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )
    # With fewer identifiers, a pattern misses the confidence even if all are seeds of one kind.
    sizes = links.groupBy("pattern").agg(count("*").alias("size"))
    promising = scratch.keep(
        sizes.filter(col("size") >= min_confidence * (col("size") + PRIOR_MISSES))
    )
    graph = scratch.keep(skew_join(links, promising, "pattern"))

    seeds = (
        mentions.dropna(subset="kind").groupBy("value").agg(F.max("kind").alias("kind"))
    )
    known = scratch.keep(
        seeds.withColumns({"confidence": lit(1.0), "iteration": lit(0)})
    )
    for iteration in range(1, iterations + 1):
        trusted = scratch.keep(
            score_patterns(graph, known).filter(col("confidence") >= min_confidence)
        )
        vouched = (
            skew_join(graph, trusted, "pattern")
            .groupBy("value")
            .agg(F.max(struct("confidence", "kind")))
        )
        new = vouched.toDF("value", "best").join(known, "value", "left_anti")
        new = scratch.keep(
            new.select("value", "best.*", lit(iteration).alias("iteration"))
        )
        if new.isEmpty():
            break
        known = known.unionByName(new)
    return known


def score_patterns(graph: DataFrame, known: DataFrame) -> DataFrame:
    """The ``confidence`` of each ``pattern`` for each ``kind``: the weighted share of its identifiers of that kind."""
    votes = skew_join(graph, known, "value").groupBy("pattern", "size", "kind")
    votes = votes.agg(
        F.sum(col("confidence").cast("decimal(20, 9)")).alias("support"),
        count("*").alias("known"),
    )
    n_known = F.sum("known").over(Window.partitionBy("pattern"))
    trials = n_known + UNKNOWN_WEIGHT * (col("size") - n_known) + PRIOR_MISSES
    return votes.select(
        "pattern", "kind", (col("support") / trials).alias("confidence")
    )


def _find_spans_by_document(
    docs: DataFrame, rules: Sequence[PiiRule], iterations: int, min_confidence: float
) -> DataFrame:
    """Only positions outlast this function; the tables that hold the values themselves are removed."""
    with ScratchSpace(docs.sparkSession) as scratch:
        mentions = scratch.keep(find_mentions(docs, rules))
        discovered = discover_identifiers(
            mentions, scratch, iterations, min_confidence
        ).filter("iteration > 0")

        places = mentions.drop("patterns")
        seeds = places.dropna(subset="kind").withColumns(
            {"confidence": lit(1.0), "iteration": lit(0)}
        )
        spans = seeds.unionByName(
            skew_join(places.filter("kind IS NULL").drop("kind"), discovered, "value")
        )

        rank = array_position(lit([rule.kind for rule in rules]), col("kind")).alias(
            "rank"
        )
        in_order = sort_array(
            collect_list(
                struct(rank, "kind", "start", "end", "confidence", "iteration")
            )
        )
        listed = transform(in_order, lambda span: span.dropFields("rank"))
        return stored(spans.groupBy("key").agg(listed.alias("spans")))


def _extract_rule_matches(text: Column, rule: PiiRule, number: int) -> Column:
    """All matches of a rule, valid or not, each with the text on both sides and its distance from the last."""

    def described(values: Column) -> Column:
        def with_gaps(gaps: Column) -> Column:
            def one(value: Column, at: Column) -> Column:
                fields = {
                    "rule": lit(number),
                    "number": at,
                    "kind": lit(rule.kind).cast("string"),
                    "value": value,
                    "valid": rule.valid(value),
                    "advance": length(gaps[at]) + length(value),
                    "before": F.right(gaps[at], lit(_CONTEXT_CHARS)),
                    "after": F.left(gaps[at + 1], lit(_CONTEXT_CHARS)),
                }
                return struct(*(field.alias(name) for name, field in fields.items()))

            return transform(values, one)

        return let(when(size(values) > 0, split(text, rule.pattern)), with_gaps)

    found = when(
        text.contains(rule.needs), regexp_extract_all(text, lit(rule.pattern), 0)
    ).otherwise(array())
    return let(found, described)


def _build_context_patterns(before: str, after: str) -> Column:
    """One and two tokens before a mention, two after it, and one on each side; ``_`` stands for the mention."""
    left, right = (
        regexp_extract_all(lower(side), lit(r"\p{L}+|[:=#]"), 0)
        for side in (before, after)
    )

    def pattern(n_before: int, n_after: int) -> Column:
        leading = (
            concat(try_element_at(left, lit(at)), lit(" "))
            for at in range(-n_before, 0)
        )
        trailing = (concat(lit(" "), get(right, at)) for at in range(n_after))
        return concat(*leading, lit("_"), *trailing)

    return array_compact(
        array(pattern(1, 0), pattern(2, 0), pattern(1, 1), pattern(0, 2))
    )
