"""Remove boilerplate lines by mining templates with a fixed-depth parse tree (based on He et al., "Drain", 2017).

1. Tokens containing a digit, ``@`` or ``://`` are masked as variable fields up front.
2. The tree routes each line to a leaf by its token count and leading tokens. The leaf is used as a grouping key.
3. The remaining tokens are the line's fields. A field is constant if enough lines in the leaf have it at the same
   position. The rest are treated as variable, provided enough of the line stays constant. Counting instead of
   merging lines incrementally makes the result order-independent and distributes a leaf of any size across tasks.
4. A template that occurs in enough documents is boilerplate, and all lines matching it are removed.
5. A long line is a passage, which two texts are unlikely to share by chance. Shared passages are deduplicated
   to their first occurrence, so the content of near-duplicates is retained once. The first occurrence is removed
   only if it is also boilerplate.

Only built-in Spark functions are used. The tree operates on hashes, so the texts are shuffled only once,
to join them with the line numbers to remove. Joins are salted to handle skewed leaves, lines and texts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shoptide.llm.keys import (
    content_key,
    hint_shuffle_hash,
    document_join_condition,
    with_node_ids,
)
from shoptide.operators.hot_keys import HotKeys, skew_join
from shoptide.storage import materialize, materialize_with_cleanup

_VARIABLE_TOKEN_PATTERN = r"(?<![^ ])(?=[^ ]*?(?:[0-9@]|://))[^ ]+"


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for grouping lines into templates and classifying templates as boilerplate.

    A template must occur in ``min_documents`` distinct texts, so exact duplicates alone can't empty a document.
    The tree branches on the first ``leading_tokens`` tokens. Every later token is a field, regardless of line length.
    A field is constant if it occurs in at least the fraction ``constant_share`` of its leaf's distinct lines,
    and a line is generalised to a template if at least the fraction ``similarity`` of its fields is constant.
    A line longer than ``passage_words`` is a passage, and is deduplicated once two distinct texts contain it.
    Its first occurrence is the earliest one in the text with the smallest ``doc_id`` (nulls last), and is retained
    in all exact duplicates of that text. Set ``passage_words`` to ``None`` to disable passage deduplication.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    constant_share: float = 0.25
    similarity: float = 0.5
    passage_words: int | None = 50


def remove_recurring_lines(
    documents: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Remove boilerplate and repeated passages from each row. Only ``text`` and ``n_chars`` are updated.

    Lines are split on line feeds, and the remaining lines keep their order and content. Blank lines are always kept.
    Null text stays null, and text that is entirely boilerplate becomes empty. Duplicate rows get identical results.
    """
    return _apply_line_removals(documents, _find_lines_to_remove(documents, rules))


def remove_repeated_passages(
    documents: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Deduplicate passages as ``remove_recurring_lines`` does, but skip template mining."""

    def find_removals() -> DataFrame:
        routes = _map_lines(
            lambda line, tokens: struct(
                _passage_hash(line, tokens, rules).alias("passage")
            )
        )
        hashed_docs = materialize(
            documents.select("doc_id", content_key("text").alias("key"), routes),
            "routes",
        )
        routed_lines = hashed_docs.select(
            "doc_id", "key", posexplode("routes").alias("line_no", "route")
        )
        return (
            _find_repeated_passages(routed_lines, "doc_id", "key")
            .groupBy("doc_id", "key")
            .agg(_collect_line_numbers())
        )

    return _apply_line_removals(
        documents,
        hint_shuffle_hash(materialize_with_cleanup(find_removals, "removals")),
    )


def build_recurring_line_report(
    documents: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Report what ``remove_recurring_lines`` removes from each row.

    Returns ``doc_id``, the cleaned ``text``, ``n_removed`` and ``removed_lines`` (zero-based line numbers).
    """
    removals = _find_lines_to_remove(documents, rules)
    removed_lines = coalesce(removals["removed_lines"], array())
    return documents.join(
        removals, document_join_condition(documents, removals), "left"
    ).select(
        documents["doc_id"],
        _drop_lines(documents["text"], removals["removed_lines"]).alias("text"),
        size(removed_lines).cast("bigint").alias("n_removed"),
        removed_lines.alias("removed_lines"),
    )


def _apply_line_removals(documents: DataFrame, removals: DataFrame) -> DataFrame:
    cleaned_docs = (
        documents.join(removals, document_join_condition(documents, removals), "left")
        .withColumn("text", _drop_lines(documents["text"], removals["removed_lines"]))
        .drop(*(removals[name] for name in removals.columns))
    )
    if "n_chars" not in documents.columns:
        return cleaned_docs
    return cleaned_docs.withColumn("n_chars", length("text").cast("bigint"))


def _find_lines_to_remove(documents: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return ``removed_lines`` for each document (``doc_id``, ``key``) that has lines to remove."""
    return hint_shuffle_hash(
        materialize_with_cleanup(
            lambda: _find_recurring_lines(documents, rules), "removals"
        )
    )


def _find_recurring_lines(documents: DataFrame, rules: TemplateRules) -> DataFrame:
    routes = _map_lines(lambda line, tokens: _line_routing_keys(line, tokens, rules))
    hashed_docs = with_node_ids(
        documents.select("doc_id", content_key("text").alias("key"), routes), "routes"
    )
    distinct_texts = materialize(
        hashed_docs.groupBy("key").agg(F.min("node").alias("node")), "distinct-texts"
    )

    # A template never spans leaves, so leaves with too few lines can't contain boilerplate and are skipped.
    leaves = hashed_docs.select(explode("routes.leaf").alias("leaf"))
    frequent_leaves = materialize(
        leaves.groupBy("leaf").count().where(col("count") >= rules.min_documents),
        "busy-leaves",
    )
    routed_lines = hashed_docs.select(
        "doc_id", "key", "node", posexplode("routes").alias("line_no", "route")
    )
    lines = routed_lines.select(
        "node", "line_no", "route.leaf", "route.variant", "route.fields"
    )
    lines = HotKeys.of(leaves, "leaf").join(
        lines, hint_shuffle_hash(frequent_leaves), "left_semi"
    )
    lines = materialize(lines.join(distinct_texts, "node", "left_semi"), "lines")

    templates = _extract_templates(lines, rules)
    hot_variants = HotKeys.of(lines, "variant")
    templated_lines = hot_variants.join(
        lines.select("variant", "node"), templates, "left"
    )
    templated_lines = templated_lines.withColumn(
        "template", coalesce("template", "variant")
    )
    template_counts = templated_lines.groupBy("template").agg(
        count_distinct("node").alias("n_texts")
    )
    recurring_templates = materialize(
        template_counts.where(col("n_texts") >= rules.min_documents),
        "recurring-templates",
    )
    matched_variants = skew_join(
        templates, recurring_templates, "template", "left_semi"
    ).select("variant")
    boilerplate = materialize(
        matched_variants.union(recurring_templates.select("template")),
        "recurring-variants",
    )

    removed_lines = hot_variants.join(
        lines.select("variant", "node", "line_no"), boilerplate, "left_semi"
    )
    removed_lines = removed_lines.select("node", "line_no").union(
        _find_repeated_passages(routed_lines, "node")
    )
    removals_by_text = (
        removed_lines.groupBy("node")
        .agg(_collect_line_numbers())
        .join(distinct_texts, "node")
        .drop("node")
    )
    return HotKeys.of(hashed_docs, "key").join(
        hashed_docs.select("doc_id", "key").distinct(), removals_by_text
    )


def _find_repeated_passages(routed_lines: DataFrame, *id_cols: str) -> DataFrame:
    """Return ``id_cols`` and ``line_no`` for all but the first occurrence of each passage shared by distinct texts."""
    passages = (
        routed_lines.select("*", "route.passage")
        .drop("route")
        .where(col("passage").isNotNull())
    )
    earliest = F.min(struct(col("doc_id").isNull(), "doc_id", "key", "line_no")).alias(
        "first"
    )
    shared = (
        passages.groupBy("passage")
        .agg(earliest, (F.min("key") != F.max("key")).alias("shared"))
        .where("shared")
    )
    first_occurrences = materialize(
        shared.select("passage", struct("first.key", "first.line_no").alias("first")),
        "passages",
    )
    occurrences = skew_join(passages, first_occurrences, "passage")
    return occurrences.where(struct("key", "line_no") != col("first")).select(
        *id_cols, "line_no"
    )


def _collect_line_numbers() -> Column:
    return sort_array(collect_set("line_no")).alias("removed_lines")


def _map_lines(route_fn: Callable[[Column, Column], Column]) -> Column:
    """Build the ``routes`` array column by applying ``route_fn`` to each line of ``text`` and its tokens."""
    lines = split("text", "\n")
    return zip_with(lines, transform(lines, _tokenize_and_mask), route_fn).alias(
        "routes"
    )


def _tokenize_and_mask(line: Column) -> Column:
    """Tokenize a line, masking tokens that match the variable-token pattern with ``<*>``.

    A line with no letters left after masking stays unmasked, so rows of numbers match only when they are equal.
    """
    normalized = regexp_replace(line, r"[\t-\r]", " ")
    masked = regexp_replace(normalized, _VARIABLE_TOKEN_PATTERN, "<*>")
    preprocessed = (
        when(~line.rlike(r"[0-9@/\t-\r]"), line)
        .when(masked.rlike(r"\p{L}"), masked)
        .otherwise(normalized)
    )
    return array_remove(split(preprocessed, " "), "")


def _line_routing_keys(line: Column, tokens: Column, rules: TemplateRules) -> Column:
    """Return a struct of the line's ``leaf``, ``variant``, ``fields`` and ``passage`` hashes, or null if it is blank."""
    leaf = xxhash64(size(tokens), F.slice(tokens, 1, rules.leading_tokens)).alias(
        "leaf"
    )
    field_tokens = F.slice(tokens, rules.leading_tokens + 1, size(tokens))
    fields = transform(field_tokens, lambda token: F.hash(token)).alias("fields")
    passage = _passage_hash(line, tokens, rules).alias("passage")
    return when(
        size(tokens) > 0,
        struct(leaf, xxhash64(tokens).alias("variant"), fields, passage),
    )


def _passage_hash(line: Column, tokens: Column, rules: TemplateRules) -> Column:
    """Return the deduplication hash of a long line, or null for a short line.

    A line that is long enough only when its variable tokens are counted, such as a labelled row of numbers,
    is hashed unmasked so that those tokens must match too.
    """
    n_words = size(array_remove(tokens, "<*>"))
    hash_input = when(n_words > rules.passage_words, tokens).otherwise(
        array_remove(split(line, r"[ \t-\r]"), "")
    )
    return when(size(tokens) > rules.passage_words, xxhash64(hash_input))


def _extract_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the ``template`` for each ``variant`` that is similar enough to the other lines in its leaf."""
    variants = materialize(
        lines.groupBy("leaf", "variant", "fields").agg(count("*").alias("n_lines")),
        "variants",
    )
    multi_variant_leaves = (
        variants.groupBy("leaf")
        .agg(count("*").alias("n_variants"))
        .where(col("n_variants") > 1)
    )
    fields = _explode_fields(
        skew_join(variants, materialize(multi_variant_leaves, "varied-leaves"), "leaf")
    )
    is_frequent = count("*") >= rules.constant_share * F.max("n_variants")
    is_constant = is_frequent & (F.sum("n_lines") >= rules.min_documents)
    constants = materialize(
        fields.groupBy("field").agg(is_constant.alias("constant")).where("constant"),
        "constants",
    )
    templates = (
        HotKeys.of(_explode_fields(variants), "field")
        .join(fields.select("field", "variant", "n_fields"), constants, "left_semi")
        .groupBy("variant", "n_fields")
        .agg(bit_xor("field").alias("template"), count("*").alias("n_constant"))
        .where(col("n_constant") >= rules.similarity * col("n_fields"))
    )
    return materialize(templates.select("variant", "template"), "templates")


def _explode_fields(variants: DataFrame) -> DataFrame:
    """Explode each variant into ``n_fields`` rows, where ``field`` is a hash of the leaf, position and value."""
    # Compute the size before exploding to avoid copying the array into every output row.
    with_counts = variants.withColumn("n_fields", size("fields"))
    exploded = with_counts.select("*", posexplode("fields").alias("place", "value"))
    return exploded.withColumn("field", xxhash64("leaf", "place", "value")).drop(
        "fields", "place", "value"
    )


def _drop_lines(text: Column, removed_lines: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), removed_lines)
        return array_join(transform(line_numbers, lambda line_no: lines[line_no]), "\n")

    # Bind the split result to a lambda variable so the text is split once rather than once per line.
    return when(removed_lines.isNull(), text).otherwise(
        transform(array(split(text, "\n")), join_remaining_lines)[0]
    )
