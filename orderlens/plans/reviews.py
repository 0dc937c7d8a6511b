"""Per-review features: label, text presence, token count, response time, TF-IDF norm and
the order's mean seller-to-buyer distance; plus the text analytics built on the same
normalised text (vocabulary, TF-IDF weights, token statistics).

Text is normalised once per review by an Arrow-batched pandas UDF (full Unicode NFD);
tokenising, stop-word filtering and counting are JVM-side array expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from orderlens.functions.dates import hours_between, parse_ts
from orderlens.functions.stopwords import PORTUGUESE_STOP_WORDS, TFIDF_STOP_WORDS
from orderlens.functions.text import WORD_RUN, WS_CLASS, WS_RUN, count_content_tokens, has_text, review_text, word_terms
from orderlens.operators.caching import cached
from orderlens.operators.relational import ORDER_DISTANCE_SQL, order_distance, ts_sql
from orderlens.sources.tables import Tables

MIN_DF = 5
MAX_FEATURES = 512

REVIEW_FEATURE_COLUMNS = ["order_id", "review_id", "review_score", "is_satisfied", "has_title", "has_message",
                          "review_text_length", "response_hours", "tfidf_norm", "avg_seller_distance_km"]


def satisfied(score: str = "review_score"):
    """1 when the score is 4 or 5, 0 otherwise, NULL for a NULL score."""
    return F.when(F.col(score).isNotNull(), (F.col(score) >= 4).cast("int"))


def review_texts(reviews: DataFrame) -> DataFrame:
    """Reviews with the normalised ``text`` column and a per-row document number."""
    return reviews.withColumn("text", review_text())


def base_review_features(reviews: DataFrame) -> DataFrame:
    """Label, presence flags, token count and response hours plus the normalised text."""
    created = parse_ts("review_creation_date")
    answered = parse_ts("review_answer_timestamp")
    return review_texts(reviews).select(
        "order_id", "review_id", "review_score", satisfied().alias("is_satisfied"),
        has_text("review_comment_title").alias("has_title"),
        has_text("review_comment_message").alias("has_message"),
        count_content_tokens("text", PORTUGUESE_STOP_WORDS).alias("review_text_length"),
        hours_between(created, answered).alias("response_hours"),
        "text")


def fit_vocabulary(texts: DataFrame, min_df: int = MIN_DF, max_features: int = MAX_FEATURES,
                   stop_words: list[str] = TFIDF_STOP_WORDS) -> DataFrame:
    """Terms in at least ``min_df`` documents; of those the ``max_features`` with the largest
    corpus count (ties: term ascending), indexed alphabetically."""
    terms = texts.select(word_terms("text", stop_words).alias("all"))
    # two partial aggregations keyed by term (map-side combined), no (document, term) shuffle
    df = terms.select(F.explode(F.array_distinct("all")).alias("term")).groupBy("term").agg(
        F.count("*").alias("doc_freq"))
    tc = terms.select(F.explode("all").alias("term")).groupBy("term").agg(F.count("*").alias("total_count"))
    kept = (df.where(F.col("doc_freq") >= min_df).join(tc, "term")
            .orderBy(F.desc("total_count"), "term").limit(max_features))
    # at most max_features rows reach the index window
    return kept.select("term", (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_index"),
                       "doc_freq", "total_count")


def vocabulary_terms(vocab: DataFrame) -> list[str]:
    """The fitted vocabulary as a list (at most ``max_features`` terms, so bounded)."""
    return [r["term"] for r in vocab.orderBy("term").collect()]


def tfidf_norm(text_col: str, vocab: list[str], stop_words: list[str] = TFIDF_STOP_WORDS):
    """1.0 when the text holds any vocabulary term, else 0.0 (rows are L2-normalised)."""
    if not vocab:
        return F.lit(0.0)
    return F.when(F.exists(word_terms(text_col, stop_words), lambda t: t.isin(vocab)), 1.0).otherwise(0.0)


def review_features(t: Tables) -> tuple[DataFrame, list[str]]:
    """The review feature table and its fitted vocabulary."""
    with cached(base_review_features(t.order_reviews)) as base:
        vocab = vocabulary_terms(fit_vocabulary(base))
    return transform_reviews(t, base, vocab), vocab


def transform_reviews(t: Tables, base: DataFrame, vocab: list[str]) -> DataFrame:
    """Review features from the base ones, a fitted vocabulary and the order's distance."""
    dist = order_distance(t.order_items, t.shop_orders, t.shoppers, t.merchants, t.geo_points)
    out = (base.withColumn("tfidf_norm", tfidf_norm("text", vocab)).drop("text")
           .join(dist, "order_id", "left"))
    return out.select(*REVIEW_FEATURE_COLUMNS)


def weighted_terms(text: str, vocab: DataFrame, n_docs: int, stop_words: list[str] = TFIDF_STOP_WORDS) -> Column:
    """Array of (term, w) for the vocabulary terms of one text: w = count x (ln((1 + n) / (1 + df)) + 1).
    Terms are counted inside the row, against the vocabulary (at most ``max_features`` terms)."""
    rarity = {r["term"]: math.log((1 + n_docs) / (1 + r["doc_freq"])) + 1 for r in vocab.collect()}
    if not rarity:
        return F.array().cast("array<struct<term: string, w: double>>")
    known = F.filter(word_terms(text, stop_words), lambda t: t.isin(list(rarity)))
    values = F.create_map(*[F.lit(x) for pair in rarity.items() for x in pair])
    return F.transform(F.array_distinct(known), lambda t: F.struct(
        t.alias("term"), (F.size(F.filter(known, lambda other: other == t)) * F.element_at(values, t)).alias("w")))


def length(weights: Column) -> Column:
    """L2 norm of weighted terms."""
    return F.sqrt(F.aggregate(weights, F.lit(0.0), lambda total, t: total + t["w"] * t["w"]))


def tfidf_weights(reviews: DataFrame, min_df: int = MIN_DF, max_features: int = MAX_FEATURES) -> DataFrame:
    """Sparse L2-normalised TF-IDF weights as a long table (review_id, order_id, row_no,
    term, weight); repeated review rows are told apart by row_no."""
    w = Window.partitionBy("review_id", "order_id").orderBy("text")
    texts = review_texts(reviews).select("review_id", "order_id", "text")
    vocab = fit_vocabulary(texts, min_df, max_features)
    numbered = texts.withColumn("row_no", (F.row_number().over(w) - 1).cast("int"))
    terms = numbered.select("review_id", "order_id", "row_no", weighted_terms("text", vocab, texts.count()).alias("terms"))
    return terms.select("*", length(F.col("terms")).alias("norm")).select(
        "review_id", "order_id", "row_no", F.inline("terms"), "norm").select(
        "review_id", "order_id", "row_no", "term", (F.col("w") / F.col("norm")).alias("weight"))


# ---------------------------------------------------------------- DuckDB twins

def _sql_list(words: list[str]) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


TEXT_SQL = ("strip_accents(lower(coalesce(review_comment_title, '') || ' ' || "
            "coalesce(review_comment_message, '')))")
_WS_SQL = WS_RUN
_PT_SQL = _sql_list(PORTUGUESE_STOP_WORDS)
_TFIDF_STOP_SQL = _sql_list(TFIDF_STOP_WORDS)


def _terms_sql(text: str) -> str:
    return (f"list_filter(regexp_extract_all({text}, '{WORD_RUN}'), "
            f"lambda t: NOT list_contains({_TFIDF_STOP_SQL}, t))")


def _tokens_sql(text: str) -> str:
    return f"list_filter(regexp_split_to_array({text}, '{_WS_SQL}'), lambda t: length(t) > 0)"



VOCABULARY_SQL = f"""
WITH docs AS (SELECT row_number() OVER () AS doc, {_terms_sql(TEXT_SQL)} AS terms FROM order_reviews),
occ AS (SELECT doc, unnest(terms) AS term FROM docs),
stats AS (SELECT term, count(DISTINCT doc) AS doc_freq, count(*) AS total_count FROM occ GROUP BY term),
kept AS (SELECT * FROM stats WHERE doc_freq >= {MIN_DF} ORDER BY total_count DESC, term LIMIT {MAX_FEATURES})
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index, doc_freq, total_count FROM kept
"""

def _present_sql(c: str) -> str:
    return f"regexp_matches(coalesce({c}, ''), '[^{WS_CLASS}]')::INTEGER"

REVIEW_FEATURES_SQL = f"""
WITH r AS (SELECT *, {TEXT_SQL} AS text FROM order_reviews),
voc AS ({VOCABULARY_SQL}),
vl AS (SELECT list(term) AS terms FROM voc),
dist AS ({ORDER_DISTANCE_SQL})
SELECT r.order_id, r.review_id, r.review_score,
       CASE WHEN r.review_score IS NOT NULL THEN (r.review_score >= 4)::INTEGER END AS is_satisfied,
       {_present_sql('r.review_comment_title')} AS has_title,
       {_present_sql('r.review_comment_message')} AS has_message,
       length(list_filter({_tokens_sql('r.text')}, lambda t: length(t) > 1 AND NOT list_contains({_PT_SQL}, t)))::INTEGER
         AS review_text_length,
       date_diff('microsecond', {ts_sql('r.review_creation_date')}, {ts_sql('r.review_answer_timestamp')}) / 3600000000.0
         AS response_hours,
       CASE WHEN length(list_intersect({_terms_sql('r.text')}, vl.terms)) > 0 THEN 1.0 ELSE 0.0 END AS tfidf_norm,
       dist.avg_seller_distance_km
FROM r CROSS JOIN vl LEFT JOIN dist ON dist.order_id = r.order_id
"""
