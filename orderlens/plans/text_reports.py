"""Text analytics over review comments: normalised text, token counts, TF-IDF vocabulary
and weights, vocabulary sweeps, frequent tokens and per-class text summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from orderlens.functions.stopwords import PORTUGUESE_STOP_WORDS, TFIDF_STOP_WORDS
from orderlens.functions.text import (count_content_tokens, fold_text_udf, has_text,
                                      review_text, whitespace_tokens, word_terms)
from orderlens.operators.caching import cached, fetched
from orderlens.operators.quantiles import exact_quantiles
from orderlens.plans.reviews import (MAX_FEATURES, MIN_DF, TEXT_SQL, VOCABULARY_SQL, _PT_SQL,
                                     _present_sql, _terms_sql, _tokens_sql, base_review_features, fit_vocabulary, length,
                                     review_texts, satisfied, tfidf_weights, weighted_terms)

MIN_DF_SWEEP = [2, 5, 10, 20]
SWEEP_CAP = 2048
TOP_TOKENS = 20


# ---------------------------------------------------------------- normalised text and tokens

def normalize_text(reviews: DataFrame) -> DataFrame:
    """Per review row: title and message joined, lower-cased, accents removed."""
    return reviews.select("review_id", "order_id", review_text().alias("text"))


NORMALIZE_TEXT_SQL = f"SELECT review_id, order_id, {TEXT_SQL} AS text FROM order_reviews"


def token_count(reviews: DataFrame) -> DataFrame:
    """Per review row: whitespace tokens longer than one character that are not stop words."""
    return reviews.select("review_id", "order_id", review_text().alias("text")).select(
        "review_id", "order_id", count_content_tokens("text", PORTUGUESE_STOP_WORDS).alias("review_text_length"))


TOKEN_COUNT_SQL = f"""
SELECT review_id, order_id,
       length(list_filter({_tokens_sql(TEXT_SQL)}, lambda t: length(t) > 1 AND NOT list_contains({_PT_SQL}, t)))::INTEGER
         AS review_text_length
FROM order_reviews"""


# ---------------------------------------------------------------- vocabulary and TF-IDF

def vocabulary(reviews: DataFrame, min_df: int = MIN_DF, max_features: int = MAX_FEATURES) -> DataFrame:
    """term, term_index (alphabetical), doc_freq, total_count of the TF-IDF vocabulary."""
    return fit_vocabulary(review_texts(reviews), min_df, max_features)





def tfidf(reviews: DataFrame) -> DataFrame:
    """Long sparse TF-IDF table, rows L2-normalised."""
    return tfidf_weights(reviews)


TFIDF_SQL = f"""
WITH docs AS (SELECT review_id, order_id,
                     (row_number() OVER (PARTITION BY review_id, order_id) - 1)::INTEGER AS row_no,
                     {_terms_sql(TEXT_SQL)} AS terms FROM order_reviews),
n AS (SELECT count(*) AS n FROM docs),
occ AS (SELECT review_id, order_id, row_no, unnest(terms) AS term FROM docs),
tf AS (SELECT review_id, order_id, row_no, term, count(*) AS tf FROM occ GROUP BY ALL),
voc AS ({VOCABULARY_SQL}),
w AS (SELECT tf.review_id, tf.order_id, tf.row_no, tf.term,
             tf.tf * (ln((1 + n.n) / (1 + voc.doc_freq)) + 1) AS w
      FROM tf JOIN voc ON voc.term = tf.term, n)
SELECT review_id, order_id, row_no, term,
       w / sqrt(sum(w * w) OVER (PARTITION BY review_id, order_id, row_no)) AS weight
FROM w
"""


def tfidf_norm_stats(reviews: DataFrame) -> DataFrame:
    """Per class: reviews, share of zero norms, exact medians of the normalised and raw norms."""
    spark = reviews.sparkSession
    with cached(_raw_norms(reviews).where("is_satisfied is not null")) as per_doc:
        agg = fetched(per_doc.groupBy("is_satisfied").agg(
            F.count("*").alias("reviews"), F.avg((F.col("norm") == 0).cast("double")).alias("zero_norm_share")))
        med = exact_quantiles(per_doc, ["norm", "raw_norm"], [0.5], by=["is_satisfied"])
    rows = {}
    for r in med:
        rows.setdefault(r["is_satisfied"], {})[r["column"]] = r["value"]
    mdf = spark.createDataFrame([(k, v.get("norm"), v.get("raw_norm")) for k, v in rows.items()],
                                "is_satisfied int, median_norm double, median_raw_norm double")
    return agg.join(mdf, "is_satisfied", "left").select(
        "is_satisfied", "reviews", "zero_norm_share", "median_norm", "median_raw_norm")


def _raw_norms(reviews: DataFrame) -> DataFrame:
    """Per review row: label, norm (1.0 with any vocabulary term, else 0.0) and the L2 norm of
    the un-normalised TF-IDF weights."""
    texts = review_texts(reviews).select(satisfied().alias("is_satisfied"), "text")
    raw = length(weighted_terms("text", fit_vocabulary(texts), texts.count()))
    return texts.select("is_satisfied", raw.alias("raw_norm")).withColumn("norm", F.when(F.col("raw_norm") > 0, 1.0).otherwise(0.0))


TFIDF_NORM_STATS_SQL = f"""
WITH docs AS (SELECT row_number() OVER () AS doc, review_score, {_terms_sql(TEXT_SQL)} AS terms FROM order_reviews),
n AS (SELECT count(*) AS n FROM docs),
occ AS (SELECT doc, unnest(terms) AS term FROM docs),
voc AS ({VOCABULARY_SQL}),
tf AS (SELECT doc, occ.term, any_value(voc.doc_freq) AS df, count(*) AS tf FROM occ JOIN voc ON voc.term = occ.term GROUP BY doc, occ.term),
raw AS (SELECT doc, sqrt(sum(pow(tf * (ln((1 + n.n) / (1 + df)) + 1), 2))) AS raw_norm FROM tf, n GROUP BY doc),
per AS (SELECT (d.review_score >= 4)::INTEGER AS is_satisfied, coalesce(raw.raw_norm, 0.0) AS raw_norm,
               CASE WHEN coalesce(raw.raw_norm, 0.0) > 0 THEN 1.0 ELSE 0.0 END AS norm
        FROM docs d LEFT JOIN raw ON raw.doc = d.doc WHERE d.review_score IS NOT NULL)
SELECT is_satisfied, count(*) AS reviews, avg((norm = 0)::DOUBLE) AS zero_norm_share,
       median(norm)::DOUBLE AS median_norm, median(raw_norm)::DOUBLE AS median_raw_norm
FROM per GROUP BY is_satisfied
"""


def vocab_sweep(reviews: DataFrame, min_dfs: list[int] = MIN_DF_SWEEP, cap: int = SWEEP_CAP) -> DataFrame:
    """Vocabulary size for each minimum document frequency, capped."""
    terms = review_texts(reviews).select(F.array_distinct(word_terms("text", TFIDF_STOP_WORDS)).alias("d"))
    df = terms.select(F.explode("d").alias("term")).groupBy("term").agg(F.count("*").alias("doc_freq"))
    return df.agg(*[F.least(F.count_if(F.col("doc_freq") >= m), F.lit(cap)).alias(str(m)) for m in min_dfs]).select(
        F.inline(F.array(*[F.struct(F.lit(m).cast("int").alias("min_df"), F.col(str(m)).cast("bigint").alias("vocab_size"))
                           for m in min_dfs])))


VOCAB_SWEEP_SQL = f"""
WITH docs AS (SELECT row_number() OVER () AS doc, {_terms_sql(TEXT_SQL)} AS terms FROM order_reviews),
occ AS (SELECT doc, unnest(terms) AS term FROM docs),
df AS (SELECT term, count(DISTINCT doc) AS doc_freq FROM occ GROUP BY term),
m AS (SELECT unnest({MIN_DF_SWEEP}) AS min_df)
SELECT m.min_df::INTEGER AS min_df, least(count(df.term), {SWEEP_CAP})::BIGINT AS vocab_size
FROM m LEFT JOIN df ON df.doc_freq >= m.min_df GROUP BY m.min_df
"""


def complaint_terms(reviews: DataFrame, min_df: int = MIN_DF) -> DataFrame:
    """For every term in ``min_df`` scored reviews: reviews of each class that have it, and by how much it is
    likelier in a dissatisfied one (difference of the log odds, each with half a review added)."""
    docs = review_texts(reviews).select((1 - satisfied()).alias("complaint"), F.array_distinct(word_terms("text", TFIDF_STOP_WORDS)).alias("terms")).where(
        "complaint is not null")
    n_bad, n_good = docs.agg(F.count_if(F.col("complaint") == 1), F.count_if(F.col("complaint") == 0)).first()
    counts = docs.select("complaint", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count_if(F.col("complaint") == 1).alias("dissatisfied_reviews"), F.count_if(F.col("complaint") == 0).alias("satisfied_reviews"))

    def odds(held: str, docs_of_class: int):
        return F.log((F.col(held) + 0.5) / (docs_of_class - F.col(held) + 0.5))

    return counts.where(F.col("dissatisfied_reviews") + F.col("satisfied_reviews") >= min_df).withColumn(
        "log_odds", odds("dissatisfied_reviews", n_bad) - odds("satisfied_reviews", n_good))


COMPLAINT_TERMS_SQL = f"""
WITH docs AS (SELECT review_score < 4 AS bad, list_distinct({_terms_sql(TEXT_SQL)}) AS terms FROM order_reviews WHERE review_score IS NOT NULL),
n AS (SELECT count(*) FILTER (bad) AS d, count(*) FILTER (NOT bad) AS s FROM docs),
t AS (SELECT term, count(*) FILTER (bad) AS d, count(*) FILTER (NOT bad) AS s FROM (SELECT bad, unnest(terms) AS term FROM docs) GROUP BY 1 HAVING count(*) >= {MIN_DF})
SELECT term, t.d AS dissatisfied_reviews, t.s AS satisfied_reviews,
       ln((t.d + 0.5) / (n.d - t.d + 0.5)) - ln((t.s + 0.5) / (n.s - t.s + 0.5)) AS log_odds
FROM t, n"""


# ---------------------------------------------------------------- token frequency

def _message_tokens(reviews: DataFrame) -> DataFrame:
    """Lower-cased message tokens, raw and accent-stripped, one row per message."""
    msg = reviews.where(F.col("review_comment_message").isNotNull()).select(
        F.lower("review_comment_message").alias("raw"), fold_text_udf("review_comment_message").alias("stripped"))
    return msg


def top_tokens(reviews: DataFrame, k: int = TOP_TOKENS) -> DataFrame:
    """The k most common whitespace tokens of messages, raw and accent-stripped."""
    msg = _message_tokens(reviews)
    tok = msg.select(F.inline(F.array(
        F.struct(F.lit("raw").alias("variant"), whitespace_tokens("raw").alias("toks")),
        F.struct(F.lit("stripped").alias("variant"), whitespace_tokens("stripped").alias("toks")))))
    counts = tok.select("variant", F.explode("toks").alias("token")).groupBy("variant", "token").agg(
        F.count("*").alias("occurrences"))
    # a bounded top-k per variant (each task keeps k rows), never a sort of all distinct tokens;
    # the ranking window then sees at most k rows per variant
    tops = None
    for v in ("raw", "stripped"):
        top = counts.where(F.col("variant") == v).orderBy(F.desc("occurrences"), "token").limit(k)
        tops = top if tops is None else tops.unionByName(top)
    w = Window.partitionBy("variant").orderBy(F.desc("occurrences"), "token")
    return tops.select("variant", F.row_number().over(w).cast("int").alias("rank"), "token", "occurrences")


TOP_TOKENS_SQL = f"""
WITH msg AS (SELECT lower(review_comment_message) AS raw, strip_accents(lower(review_comment_message)) AS stripped
             FROM order_reviews WHERE review_comment_message IS NOT NULL),
tok AS (SELECT 'raw' AS variant, unnest({_tokens_sql('raw')}) AS token FROM msg
        UNION ALL SELECT 'stripped', unnest({_tokens_sql('stripped')}) FROM msg),
c AS (SELECT variant, token, count(*) AS occurrences FROM tok GROUP BY ALL),
r AS (SELECT variant, row_number() OVER (PARTITION BY variant ORDER BY occurrences DESC, token)::INTEGER AS rank,
             token, occurrences FROM c)
SELECT * FROM r WHERE rank <= {TOP_TOKENS}
"""


def stopword_hits(reviews: DataFrame) -> DataFrame:
    """Total stop-word tokens in messages, raw (accents kept) and accent-stripped."""
    msg = _message_tokens(reviews)
    cnt = lambda c: F.size(F.filter(whitespace_tokens(c), lambda t: t.isin(PORTUGUESE_STOP_WORDS)))
    agg = msg.agg(F.sum(cnt("raw")).alias("raw"), F.sum(cnt("stripped")).alias("stripped"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit("raw").alias("variant"), F.coalesce("raw", F.lit(0)).cast("bigint").alias("stopword_tokens")),
        F.struct(F.lit("stripped").alias("variant"), F.coalesce("stripped", F.lit(0)).cast("bigint").alias("stopword_tokens")))))


STOPWORD_HITS_SQL = f"""
WITH msg AS (SELECT lower(review_comment_message) AS raw, strip_accents(lower(review_comment_message)) AS stripped
             FROM order_reviews WHERE review_comment_message IS NOT NULL),
tok AS (SELECT 'raw' AS variant, unnest({_tokens_sql('raw')}) AS token FROM msg
        UNION ALL SELECT 'stripped', unnest({_tokens_sql('stripped')}) FROM msg),
v AS (SELECT unnest(['raw', 'stripped']) AS variant)
SELECT v.variant, count(tok.token)::BIGINT AS stopword_tokens
FROM v LEFT JOIN tok ON tok.variant = v.variant AND list_contains({_PT_SQL}, tok.token)
GROUP BY v.variant
"""


def text_length(reviews: DataFrame) -> DataFrame:
    """Review count, share without a message, mean and max message length in code points."""
    m = F.col("review_comment_message")
    nonempty = m.isNotNull() & (m != "")
    return reviews.agg(
        F.count("*").alias("reviews"),
        F.avg((~nonempty).cast("double")).alias("empty_share"),
        F.avg(F.when(nonempty, F.length(m))).alias("mean_chars"),
        F.max(F.when(nonempty, F.length(m))).cast("int").alias("max_chars"))


TEXT_LENGTH_SQL = """
SELECT count(*) AS reviews,
       avg(CASE WHEN review_comment_message IS NULL OR review_comment_message = '' THEN 1.0 ELSE 0.0 END) AS empty_share,
       avg(CASE WHEN review_comment_message <> '' THEN length(review_comment_message) END) AS mean_chars,
       max(CASE WHEN review_comment_message <> '' THEN length(review_comment_message) END)::INTEGER AS max_chars
FROM order_reviews
"""


# ---------------------------------------------------------------- per-class summaries




def class_feature_shares(reviews: DataFrame) -> DataFrame:
    """Long table of per-class rates of has_title, has_message and has_text."""
    flags = reviews.where(F.col("review_score").isNotNull()).select(
        satisfied().alias("is_satisfied"), has_text("review_comment_title").alias("has_title"),
        has_text("review_comment_message").alias("has_message"))
    flags = flags.withColumn("has_text", F.greatest("has_title", "has_message"))
    wide = flags.groupBy("is_satisfied").agg(*[F.avg(c).alias(c) for c in ["has_title", "has_message", "has_text"]])
    return wide.unpivot("is_satisfied", ["has_title", "has_message", "has_text"], "feature", "share")


CLASS_FEATURE_SHARES_SQL = f"""
WITH f AS (SELECT (review_score >= 4)::INTEGER AS is_satisfied,
                  {_present_sql('review_comment_title')} AS has_title,
                  {_present_sql('review_comment_message')} AS has_message
           FROM order_reviews WHERE review_score IS NOT NULL),
g AS (SELECT is_satisfied, avg(has_title) AS has_title, avg(has_message) AS has_message,
             avg(greatest(has_title, has_message)) AS has_text FROM f GROUP BY is_satisfied)
UNPIVOT g ON has_title, has_message, has_text INTO NAME feature VALUE share
"""


def text_summary(reviews: DataFrame) -> DataFrame:
    """Per class: reviews, title and message rates, exact medians of tokens and response hours."""
    spark = reviews.sparkSession
    with cached(base_review_features(reviews.where(F.col("review_score").isNotNull())).drop("text")) as base:
        agg = fetched(base.groupBy("is_satisfied").agg(
            F.count("*").alias("reviews"), F.avg("has_title").alias("title_rate"), F.avg("has_message").alias("message_rate")))
        med = exact_quantiles(base, ["review_text_length", "response_hours"], [0.5], by=["is_satisfied"])
    rows = {}
    for r in med:
        rows.setdefault(r["is_satisfied"], {})[r["column"]] = r["value"]
    mdf = spark.createDataFrame([(k, v.get("review_text_length"), v.get("response_hours")) for k, v in rows.items()],
                                "is_satisfied int, median_tokens double, median_response_hours double")
    return agg.join(mdf, "is_satisfied", "left").select(
        "is_satisfied", "reviews", "title_rate", "message_rate", "median_tokens", "median_response_hours")


def _ts(col: str) -> str:
    from orderlens.operators.relational import ts_sql
    return ts_sql(col)


TEXT_SUMMARY_SQL = f"""
WITH f AS (SELECT (review_score >= 4)::INTEGER AS is_satisfied,
                  {_present_sql('review_comment_title')} AS has_title,
                  {_present_sql('review_comment_message')} AS has_message,
                  length(list_filter({_tokens_sql(TEXT_SQL)}, lambda t: length(t) > 1 AND NOT list_contains({_PT_SQL}, t)))
                    AS tokens,
                  date_diff('microsecond', {_ts('review_creation_date')}, {_ts('review_answer_timestamp')}) / 3600000000.0
                    AS response_hours
           FROM order_reviews WHERE review_score IS NOT NULL)
SELECT is_satisfied, count(*) AS reviews, avg(has_title) AS title_rate, avg(has_message) AS message_rate,
       median(tokens)::DOUBLE AS median_tokens, median(response_hours)::DOUBLE AS median_response_hours
FROM f GROUP BY is_satisfied
"""
