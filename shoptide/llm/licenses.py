"""Rule-based license detection using Spark's built-in functions.

A single pass tokenizes each text and looks up rule keywords. Only rules whose keyword is present are
evaluated, so most texts skip the rule regexes entirely. Only the few matches are shuffled, never the texts.

Overlapping detections are resolved in two steps. First, a detection contained in another is suppressed; for
identical spans, the highest-priority rule is kept. Then, among the remaining detections, any that overlaps one
from a higher-priority rule is also suppressed.
"""

import json
import string
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    lower,
    map_keys,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from shoptide.llm.keys import content_key
from shoptide.llm.license_rules import RULES, Rule
from shoptide.operators.hot_keys import skew_join
from shoptide.storage import materialize

_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Detect licenses in the full text of each document using ``rules``, given in priority order.

    Returns one row per input row with ``doc_id``, ``n_words``, all ``detections`` in text order, and the sorted
    ``labels`` and highest confidence (``score``) of the unsuppressed detections. Each detection has zero-based word
    offsets ``start`` and ``end`` (exclusive), its rule's ``label``, ``kind`` and ``confidence``, and ``suppressed``.
    A null or empty text has no words, no detections and a score of 0. Duplicate rows get identical results.
    """
    scanned_df = materialize(_match_rules(documents, rules), "license-matches")
    matches_df = (
        scanned_df.where(size("matches") > 0)
        .select("key", "matches")
        .distinct()
        .repartition("key")
    )
    metadata = [
        {"label": rule.label, "kind": rule.kind, "confidence": rule.confidence}
        for rule in rules
    ]
    rule_metadata = _nested_literal(
        metadata, "array<struct<label: string, kind: string, confidence: double>>"
    )[col("rule")]
    flagged_df = _flag_suppressed_detections(_locate_matches(matches_df)).withColumn(
        "about", rule_metadata
    )
    detection = struct(
        "start", "end", "about.label", "about.kind", "about.confidence", "suppressed"
    )
    detections_df = flagged_df.groupBy("key").agg(
        sort_array(collect_list(detection)).alias("detections")
    )

    detections = coalesce("detections", array())
    unsuppressed = F.filter(detections, lambda x: ~x["suppressed"])
    return skew_join(
        scanned_df.drop("matches"),
        materialize(detections_df, "license-detections"),
        "key",
        "left",
    ).select(
        "doc_id",
        "n_words",
        detections.alias("detections"),
        sort_array(array_distinct(unsuppressed["label"])).alias("labels"),
        coalesce(array_max(unsuppressed["confidence"]), lit(0.0)).alias("score"),
    )


def _nested_literal(value: list | dict, schema: str) -> Column:
    """Build a nested literal from JSON. The optimizer constant-folds the expression."""
    return from_json(lit(json.dumps(value)), schema)


def _match_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute each row's ``matches``: per matching rule, the word counts of its matches and the gaps before them."""
    keyword_index = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        keyword_index[rule.keyword].append(
            {"rule": rule_id, "regex": f" (?:{rule.pattern})(?= )"}
        )
    rules_by_keyword = _nested_literal(
        keyword_index, "map<string, array<struct<rule: int, regex: string>>>"
    )

    # After normalization, each word is preceded by exactly one space, so counting spaces gives a segment's word count.
    normalized = translate(
        concat(lit(" "), "text", lit(" ")),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    normalized = regexp_replace(normalized, _WORD_SEPARATOR_PATTERN, " ")

    def count_words(segments: Column) -> Column:
        return transform(
            segments, lambda x: octet_length(x) - octet_length(replace(x, lit(" ")))
        )

    def apply_candidate_rules(text: Column) -> Column:
        def add_match_sizes(candidate: Column) -> Column:
            sizes = count_words(regexp_extract_all(text, candidate["regex"], 0))
            return candidate.withField("sizes", sizes)

        def add_gaps(result: Column) -> Column:
            return result.withField(
                "gaps", count_words(split(text, result["regex"]))
            ).dropFields("regex")

        results = transform(
            flatten(transform("keywords", lambda keyword: rules_by_keyword[keyword])),
            add_match_sizes,
        )
        return transform(F.filter(results, lambda x: size(x["sizes"]) > 0), add_gaps)

    words = regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD_PATTERN), 0)
    keywords = array_intersect("words", map_keys(rules_by_keyword))
    # Bind the normalized text to a lambda variable so it is not recomputed for each rule.
    matches = when(
        size("keywords") > 0, transform(array(normalized), apply_candidate_rules)[0]
    )
    return (
        documents.select("doc_id", "text", words.alias("words"))
        .select(
            "doc_id",
            "text",
            size("words").cast("bigint").alias("n_words"),
            keywords.alias("keywords"),
        )
        .select(
            "doc_id",
            content_key("text").alias("key"),
            "n_words",
            matches.alias("matches"),
        )
    )


def _locate_matches(matches_df: DataFrame) -> DataFrame:
    """Return one row per match with ``key``, ``rule`` and the word offsets ``start`` and ``end``."""
    gap_size_pairs = posexplode(arrays_zip("gaps", "sizes")).alias("place", "step")
    end = F.sum(col("step.gaps") + col("step.sizes")).over(
        Window.partitionBy("key", "rule").orderBy("place")
    )
    return (
        matches_df.select("key", inline("matches"))
        .select("key", "rule", gap_size_pairs)
        .where(col("step.sizes").isNotNull())
        .select(
            "key", "rule", (end - col("step.sizes")).alias("start"), end.alias("end")
        )
    )


def _flag_suppressed_detections(detections_df: DataFrame) -> DataFrame:
    """Add a ``suppressed`` flag to each detection based on span containment and rule priority."""
    span_window = Window.partitionBy("key").orderBy("start", desc("end"), "rule")
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    top_priority_rule = F.min(when(~col("contained"), col("rule"))).over(
        Window.partitionBy("key", "word")
    )
    return (
        detections_df.withColumn(
            "contained", coalesce(max_previous_end >= col("end"), lit(False))
        )
        .withColumn("word", explode(sequence("start", col("end") - 1)))
        .withColumn("beaten", col("contained") | (top_priority_rule < col("rule")))
        .groupBy("key", "rule", "start", "end")
        .agg(bool_or("beaten").alias("suppressed"))
    )
