"""Named queries that run each operator on a directory of corpus tables, with reference DuckDB SQL where possible."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    col,
    crc32,
    sha2,
    size,
    sort_array,
)

from shoptide.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    language,
    licenses,
    line_templates,
    near_dedup,
)
from shoptide.llm.license_rules import FAMILY, FAMILY_PHRASES
from shoptide.llm.quality import MIN_QUALITY_SCORE, quality_score, train_quality_model
from shoptide.llm.tables import load_corpus_tokenizer, read_corpus_table
from shoptide.llm.toxicity import predict_toxicity, train_toxicity_chain


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and connected component within its label, at a cosine similarity of at least 0.93."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near-duplicates."""
    return near_dedup.find_near_duplicate_clusters(
        read_corpus_table(spark, data_dir, "documents")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A quarter of the labels are ``held_out`` from training for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _fold_id(4) == 2
    model = train_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    scored = documents.select(
        "doc_id", is_held_out.alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, with a digest of the matched item ids."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.compute_benchmark_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``toxic`` flag, the classifier chain's final ``score`` and per-category probabilities."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chain = train_toxicity_chain(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    score = col("chances.toxic")
    category_probs = [
        col("chances")[name].alias(f"p_{name}") for name in chain.categories[:-1]
    ]
    scored = documents.select("doc_id", predict_toxicity(chain).alias("chances"))
    return scored.select(
        "doc_id", (score >= 0.5).alias("toxic"), score.alias("score"), *category_probs
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and report the removed line numbers per document."""
    return line_templates.build_recurring_line_report(
        read_corpus_table(spark, data_dir, "documents")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode_documents(
        documents, load_corpus_tokenizer(), decode_again=True
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        _digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are ``held_out`` from training for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _fold_id(5) == 0
    prediction = language.predict_language(
        language.train_language_model(documents.where(~is_held_out))
    )
    scored = documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return scored.select(
        "doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score"
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document.

    The base columns cover every mention of a license family, including those inside a more specific detection.
    ``labels`` contains those families plus the labels of all unsuppressed detections.
    """
    scanned = licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("detections", lambda detection: detection["kind"] == FAMILY)
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join(sort_array(array_union("base.label", "labels")), ",").alias(
            "labels"
        ),
        "score",
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

# Both queries below assume that doc_id is unique.
BENCHMARK_CONTAMINATION_SQL = f"""
    WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark),
    windows AS (
        SELECT item_id, width,
            unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
        FROM items WHERE width > 0
    ),
    places AS (
        SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
            unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
        FROM texts, (SELECT DISTINCT width FROM windows)
    ),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
        FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
              FROM places JOIN windows USING (phrase))
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
        sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
        coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)
"""

LICENSE_FAMILY_MENTIONS_SQL = f"""
    WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    phrases AS (FROM (VALUES {", ".join(map(repr, FAMILY_PHRASES.items()))}) AS listed(phrase, family)),
    places AS (
        SELECT doc_id, family,
            unnest([i - 1 FOR i IN range(1, len(words) + 1) IF words[i:i + len(parts) - 1] = parts]) AS place
        FROM texts, (SELECT family, string_split(phrase, ' ') AS parts FROM phrases)
        WHERE list_contains(words, parts[1])
    )
    SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
        max(place) AS last_word, coalesce(string_agg(DISTINCT family, ',' ORDER BY family), '') AS base_labels
    FROM texts LEFT JOIN places USING (doc_id)
    GROUP BY doc_id
"""
