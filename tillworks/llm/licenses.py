"""License detection: match notices to templates by TF-IDF cosine similarity and inherit from parent directories.

A notice can appear anywhere in a text. Texts are split into sentences, and those that mostly use the template
vocabulary are classified as legal text. Each legal sentence, and each run of them, is a candidate passage. Passages
and templates are sparse unigram and bigram vectors, so their dot products reduce to a join on the term and a sum.
Uses only built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    get,
    inline,
    lag,
    lit,
    ln,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworks.llm.columns import evaluate_once, text_or_empty
from tillworks.llm.frames import stored
from tillworks.llm.license_texts import ALL_RIGHTS_RESERVED, TEMPLATES
from tillworks.operators.frames import literal_rows
from tillworks.operators.joins import skew_join
from tillworks.sources.scratch import ScratchSpace

MIN_SIMILARITY = 0.75
MIN_LEGAL_WORD_RATIO = 0.6
# Assigned to a license file that matches no template. It still overrides licenses from parent directories.
UNKNOWN_LICENSE = "Unknown"

LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:-[^/.]+(?:\.[0-9]+)*)?(?:\.(?:txt|md|rst|lesser|lib))?$"
# Distinguishes a license notice from a passing mention of MIT or Apache. Matched against lowercased text.
LICENSE_KEYWORD_PATTERN = "licen[cs]|copyright|rights reserved|public domain|creative commons|cc[ -]by|cc0|gpl|mpl[ -]2"
# Stop words that can appear in any notice and do not help distinguish between licenses.
BOILERPLATE_WORDS = """
    a an the this these is are of to under terms license licence licensed licenced released distributed available
    published work file code project program content text spdx identifier version v only
""".split()

_SENTENCE_END = r"\n|(?<=[.!?;])(?<!\bv\.)\s"
# Maximum consecutive non-legal sentences within a run, such as the copyright holder's name and address.
_MAX_GAP = 2


def match_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the ``license`` and highest ``similarity`` for each ``key`` whose ``text`` contains license notices.

    Each passage is matched to its most similar template; ties go to the first license by name. Multiple licenses
    are joined with " AND ". "All rights reserved" is reported only if nothing else matches, because many open
    licenses also start with it. IDF weights come only from the templates, so each file is scored independently.
    """
    template_rows = [
        (name, text) for name, texts in templates.items() for text in texts
    ]
    indexed_rows = [
        (template_id, *row) for template_id, row in enumerate(template_rows)
    ]
    templates_df = literal_rows(
        files.sparkSession, indexed_rows, "template int, license string, text string"
    )
    templates_df = templates_df.select(
        "template", "license", _words(lower("text")).alias("words")
    )
    vocabulary = (
        templates_df.select(explode("words").alias("word"))
        .agg(collect_set("word"))
        .first()[0]
    )

    with ScratchSpace(files.sparkSession) as scratch:
        postings = scratch.keep(_build_inverted_index(templates_df, len(templates)))
        terms = _extract_legal_passages(files, vocabulary).select(
            "key", "passage", explode(_extract_terms("words")).alias("term")
        )
        weighted = terms.join(broadcast(postings), "term", "left")
        weighted = weighted.withColumn(
            "idf", coalesce("idf", lit(1 + math.log(1 + len(templates))))
        )
        normalized = weighted.withColumn(
            "weight", col("idf") / _l2_norm("key", "passage")
        )

        weight_pairs = normalized.select("key", "passage", "weight", inline("postings"))
        similarities = weight_pairs.groupBy(
            "key", "passage", "template", "license"
        ).agg(
            F.round(F.sum(col("weight") * col("template_weight")), 6).alias(
                "similarity"
            )
        )
        candidates = similarities.filter(col("similarity") >= min_similarity).groupBy(
            "key", "passage"
        )
        best_matches = candidates.agg(
            F.min(struct((-col("similarity")).alias("distance"), "license")).alias(
                "best"
            )
        )

        file_matches = best_matches.groupBy("key").agg(collect_set("best").alias("all"))
        license_grants = F.filter(
            "all", lambda match: match["license"] != ALL_RIGHTS_RESERVED
        )
        effective_matches = when(size(license_grants) > 0, license_grants).otherwise(
            col("all")
        )
        similarity = -array_min(effective_matches["distance"])
        return stored(
            file_matches.select(
                "key",
                _concat_licenses(effective_matches["license"]),
                similarity.alias("similarity"),
            )
        )


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Resolve the effective ``license`` for each row of ``files`` (``doc_id``, ``path``, ``text``).

    A file uses its ``own_license``, with its ``similarity``, if :func:`match_licenses` finds one. Otherwise it
    inherits from the nearest ancestor directory that contains license files, such as LICENSE or COPYING.txt.
    That directory is reported in ``inherited_from``. If neither applies, the license is null.

    Paths are slash-separated. A file without a path inherits nothing, and null or empty text matches no notice.
    Duplicate rows and null ids are preserved. Only legal sentences are shuffled, never the full text.
    """
    path = col("path").cast("string")
    keyed = files.select(
        "doc_id",
        path,
        struct("doc_id", path, xxhash64(text_or_empty())).alias("key"),
        "text",
    )
    matched = match_licenses(keyed, templates, min_similarity).withColumnRenamed(
        "license", "own_license"
    )

    is_license_file = col("path").rlike(LICENSE_FILE_PATTERN)
    own_license = coalesce("own_license", when(is_license_file, UNKNOWN_LICENSE))
    folder = array_remove(
        split(regexp_replace("path", "(?<![^/])[^/]*+$", ""), "/"), ""
    )
    rows = (
        keyed.drop("text")
        .join(matched, "key", "left")
        .withColumns({"own_license": own_license, "folder": folder})
    )
    rows = stored(rows.drop("key"))

    declared = rows.filter(is_license_file).select(
        "folder", explode(split("own_license", " AND ")).alias("name")
    )
    declared = stored(
        declared.groupBy("folder").agg(_concat_licenses(collect_set("name")))
    )
    inherited = stored(
        _resolve_inherited_licenses(rows.select("folder").dropna().distinct(), declared)
    )

    should_inherit = col("own_license").isNull()
    return skew_join(rows, inherited, "folder", "left").select(
        "doc_id",
        "path",
        coalesce("own_license", "license").alias("license"),
        "own_license",
        "similarity",
        when(should_inherit, array_join("ancestor", "/")).alias("inherited_from"),
    )


def _resolve_inherited_licenses(folders: DataFrame, declared: DataFrame) -> DataFrame:
    """Find each folder's nearest ancestor that declares a license, including the folder itself."""
    ancestors = transform(
        sequence(lit(0), size("folder")), lambda depth: F.slice("folder", 1, depth)
    )
    folder_ancestors = folders.withColumn("ancestor", explode(ancestors))
    licensed_ancestors = skew_join(
        folder_ancestors, declared.withColumnRenamed("folder", "ancestor"), "ancestor"
    )
    deepest = max_by(struct("ancestor", "license"), size("ancestor"))
    return (
        licensed_ancestors.groupBy("folder")
        .agg(deepest.alias("deepest"))
        .select("folder", "deepest.*")
    )


def _build_inverted_index(templates_df: DataFrame, n_licenses: int) -> DataFrame:
    """Map each ``term`` to its ``idf`` across licenses and its L2-normalized weight in each template."""
    terms = templates_df.select(
        "template", "license", explode(_extract_terms("words")).alias("term")
    ).coalesce(1)
    doc_frequency = size(collect_set("license").over(Window.partitionBy("term")))
    weighted = terms.withColumn("idf", 1 + ln((1 + n_licenses) / (1 + doc_frequency)))
    normalized = weighted.withColumn(
        "template_weight", col("idf") / _l2_norm("template")
    )
    posting = struct("template", "license", "template_weight")
    return normalized.groupBy("term", "idf").agg(
        collect_list(posting).alias("postings")
    )


def _extract_legal_passages(files: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return the ``words`` of each legal sentence or run that contains a license keyword, numbered per ``key``."""
    texts = files.select("key", evaluate_once(text=lower(text_or_empty()))).filter(
        col("text").rlike(LICENSE_KEYWORD_PATTERN)
    )
    sentence_array = F.filter(
        split("text", _SENTENCE_END), lambda sentence: sentence.rlike(r"\p{L}")
    )
    sentences = texts.select(
        "key", posexplode(sentence_array).alias("number", "sentence")
    )
    sentence = col("sentence")
    sentences = sentences.select(
        "key",
        "number",
        evaluate_once(
            words=_words(sentence), cue=sentence.rlike(LICENSE_KEYWORD_PATTERN)
        ),
    )

    n_vocab_words = expr(
        f"size(filter(words, word -> word IN ({', '.join(map(repr, ['', *vocabulary]))})))"
    )
    legal_sentences = sentences.filter(
        n_vocab_words >= MIN_LEGAL_WORD_RATIO * size("words")
    ).distinct()

    sentence_window = Window.partitionBy("key").orderBy("number")
    is_run_start = coalesce(
        col("number") - lag("number").over(sentence_window) > _MAX_GAP + 1, lit(True)
    )
    runs = legal_sentences.withColumn("opens", is_run_start).withColumn(
        "run", count_if("opens").over(sentence_window)
    )
    sentence_passage = struct(col("number").alias("passage"), "words", "cue")
    runs = runs.groupBy("key", "run").agg(
        sort_array(collect_list(sentence_passage)).alias("parts")
    )

    run_passage = struct(
        (-col("run")).cast("int").alias("passage"),
        flatten("parts.words").alias("words"),
        array_contains("parts.cue", True).alias("cue"),
    )
    return (
        runs.select("key", inline(array_append("parts", run_passage)))
        .filter("cue")
        .drop("cue")
    )


def _words(lowercase_text: Column) -> Column:
    """Tokenize into words and version numbers, normalizing 2.0 to 2 and removing stop words."""
    tokens = regexp_extract_all(
        lowercase_text, lit(r"(\p{L}+|[0-9]+(?:\.[1-9][0-9]*)?)(?:\.0\b)?"), 1
    )
    return F.filter(tokens, lambda word: ~word.isin(BOILERPLATE_WORDS))


def _extract_terms(words_col: str) -> Column:
    """Return unigrams and bigrams, deduplicated so that repetition does not inflate similarity."""
    bigrams = transform(
        words_col, lambda word, i: concat(get(words_col, i - 1), lit(" "), word)
    )
    return array_distinct(concat(words_col, array_compact(bigrams)))


def _l2_norm(*partition_cols: str) -> Column:
    return sqrt(
        F.sum(col("idf") * col("idf")).over(Window.partitionBy(*partition_cols))
    )


def _concat_licenses(licenses: Column) -> Column:
    return array_join(sort_array(array_distinct(licenses)), " AND ").alias("license")
