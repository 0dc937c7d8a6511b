"""Runnable jobs: one function per query, each taking (spark, source_folder) and returning
the query's result as a DataFrame.

Jobs that write (staging tables, the dataset, models, stream sinks) write under a fresh
folder of the cluster's shared checkpoint location (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pyspark.ml import PipelineModel

from orderlens.ml import backtest, drift, early_warning, experiments as ex, metrics, models as md, prepare as pp
from orderlens.operators import quality, relational as rel, sampling
from orderlens.plans import assemble, commerce, daily, history, incremental as inc, reports as rp, text_reports as tr
from orderlens.plans import transactions as tx
from orderlens.session import compile_wide_rows, shared_root, work_dir
from orderlens.streaming import monitoring as mon, requests as rq, serving
from orderlens.sources import lake as lake_io
from orderlens.sources.lake import Lake
from orderlens.sources.tables import Tables

# Date stamped into the ids of the demo increment built by ``sample_rekey``.
DEMO_INCREMENT_DATE = "20231001"


# ---------------------------------------------------------------- feature build

def build_initial_dataset(spark: SparkSession, sf_dir: str, lake: Lake) -> tuple[DataFrame, dict]:
    """Both staging tables, the gate on them, then the initial batch.  A failed check stops the build."""
    return daily.build_dataset(spark, Tables(spark, sf_dir), lake)


# Raised when the feature code changes what it writes, so older builds are not reused.
FEATURE_VERSION = 3
FEATURE_INPUTS = ["shop_orders", "shoppers", "order_items", "products", "order_payments", "order_reviews",
                  "merchants", "geo_points"]


def shared_lake(spark: SparkSession, sf_dir: str) -> Lake:
    """The lake that holds the feature build of this input: one per input fingerprint under
    the shared checkpoint folder, so model training and reports read the written dataset
    instead of rebuilding it."""
    compile_wide_rows(spark)
    t = Tables(spark, sf_dir)
    fp = lake_io.input_fingerprint(spark, [t.path(n) for n in FEATURE_INPUTS])
    return Lake(f"{shared_root(spark)}/orderlens/lake-{FEATURE_VERSION}-{fp}")


def _built(spark: SparkSession, lake: Lake) -> bool:
    # the index is written after the initial batch, so its marker means the batch is complete
    return (lake_io.path_exists(spark, f"{lake.dataset}/batch_id={assemble.INITIAL_BATCH}")
            and lake_io.path_exists(spark, f"{lake.index}/batch_id={assemble.INITIAL_BATCH}")
            and lake_io.path_exists(spark, lake.zone("state", "transactions", "_SUCCESS")))


def ensure_initial_dataset(spark: SparkSession, sf_dir: str) -> Lake:
    """The shared lake, with the initial batch built if it is not there yet."""
    lake = shared_lake(spark, sf_dir)
    if not _built(spark, lake):
        build_initial_dataset(spark, sf_dir, lake)
    return lake


def dataset_rows(spark: SparkSession, sf_dir: str, filled: bool = True) -> DataFrame:
    """The initial batch of the dataset (the labelled order/review feature rows).  With
    ``filled=False`` the seller distance is NULL again where it was filled in."""
    lake = ensure_initial_dataset(spark, sf_dir)
    rows = spark.read.parquet(f"{lake.dataset}/batch_id={assemble.INITIAL_BATCH}").select(*assemble.FINAL_COLUMNS)
    if not filled:
        rows = rows.withColumn("avg_seller_distance_km",
                               F.when(F.col("has_seller_distance") == 1, F.col("avg_seller_distance_km")))
    return rows


def lake_over_initial(spark: SparkSession, sf_dir: str, name: str) -> Lake:
    """A new lake for jobs that append to the dataset; the initial batch is read where it is."""
    return Lake(work_dir(spark, name), ensure_initial_dataset(spark, sf_dir))


def transaction_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return daily.stage_transactions(spark, Tables(spark, sf_dir), Lake(work_dir(spark, "transaction_features")))[0]


def review_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return daily.stage_reviews(spark, Tables(spark, sf_dir), Lake(work_dir(spark, "review_features")))[0]


def final_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build (or rebuild) the initial batch and key index in the input's shared lake."""
    return build_initial_dataset(spark, sf_dir, shared_lake(spark, sf_dir))[0].select(*assemble.FINAL_COLUMNS)


def order_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    feats, _ = tx.transaction_features(Tables(spark, sf_dir))
    return assemble.order_rollup(feats)


# ---------------------------------------------------------------- joins and rollups

def enrich_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return rel.enrich_orders(t.shop_orders, t.shoppers, t.order_items, t.products, t.category_names,
                             t.order_payments).select(*rel.ENRICH_ORDERS_COLUMNS)


def enrich_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return rel.enrich_items(t.order_items, t.shop_orders, t.products, t.category_names)


def payment_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rel.payment_rollup(Tables(spark, sf_dir).order_payments)


def zip_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rel.zip_centroids(Tables(spark, sf_dir).geo_points)


def seller_customer_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return rel.seller_customer_pairs(t.order_items, t.shop_orders, t.shoppers, t.merchants, t.geo_points)


def order_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return rel.order_distance(t.order_items, t.shop_orders, t.shoppers, t.merchants, t.geo_points)


def basket_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rel.basket_summary(Tables(spark, sf_dir).order_items)


# ---------------------------------------------------------------- text

def normalize_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tr.normalize_text(Tables(spark, sf_dir).order_reviews)


def token_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tr.token_count(Tables(spark, sf_dir).order_reviews)


def vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tr.vocabulary(Tables(spark, sf_dir).order_reviews)


def tfidf(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tr.tfidf(Tables(spark, sf_dir).order_reviews)


def tfidf_norm_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tr.tfidf_norm_stats(Tables(spark, sf_dir).order_reviews)


def vocab_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tr.vocab_sweep(Tables(spark, sf_dir).order_reviews)


def top_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tr.top_tokens(Tables(spark, sf_dir).order_reviews)


def stopword_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tr.stopword_hits(Tables(spark, sf_dir).order_reviews)


def text_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tr.text_length(Tables(spark, sf_dir).order_reviews)


def text_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tr.text_summary(Tables(spark, sf_dir).order_reviews)


def class_feature_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tr.class_feature_shares(Tables(spark, sf_dir).order_reviews)


# ---------------------------------------------------------------- reports and profiling

def late_satisfaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return rp.late_satisfaction(t.shop_orders, t.order_reviews)


def target_rate(spark: SparkSession, sf_dir: str, group: str = "is_late_delivery") -> DataFrame:
    return rp.target_rate(dataset_rows(spark, sf_dir), group)


def value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.value_counts(Tables(spark, sf_dir))


def group_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.group_medians(dataset_rows(spark, sf_dir, filled=False))


def group_medians_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.group_medians_approx(dataset_rows(spark, sf_dir, filled=False))


def payment_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return rp.payment_summary(t.order_payments, t.order_reviews)


def null_profile(spark: SparkSession, sf_dir: str, table: str = "shop_orders") -> DataFrame:
    return rp.null_profile(Tables(spark, sf_dir)[table])


def describe(spark: SparkSession, sf_dir: str, table: str = "order_items") -> DataFrame:
    return rp.describe(Tables(spark, sf_dir)[table])


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.correlation_matrix(dataset_rows(spark, sf_dir))


def histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.histograms(Tables(spark, sf_dir))


def box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.box_stats(dataset_rows(spark, sf_dir, filled=False))


def top_k_states(spark: SparkSession, sf_dir: str, k: int = 15) -> DataFrame:
    return rp.top_k_states(Tables(spark, sf_dir), k)


def impute_median_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate fill values; the filled transaction table is written beside them."""
    t = Tables(spark, sf_dir)
    lines = tx.order_lines(t).persist()
    fills, medians = rp.impute_median_approx(lines)
    path = Lake(work_dir(spark, "impute_median_approx")).zone("staging", "transactions_approx")
    tx.transform_transactions(lines, tx.fit_transactions(lines, medians)).write.mode("overwrite").parquet(path)
    lines.unpersist()
    derived = ["is_late_delivery", "freight_ratio", *tx.PRICE_BIN_COLUMNS]
    return fills.unionByName(rp.impute_median_approx(spark.read.parquet(path), derived)[0])


def sample_n(spark: SparkSession, sf_dir: str, n: int = 400, seed: int = 42) -> DataFrame:
    return sampling.sample_n(Tables(spark, sf_dir).order_reviews, n, ["review_id", "order_id"], seed)


def sample_rekey(spark: SparkSession, sf_dir: str, n: int = 400, seed: int = 42,
                 date_yyyymmdd: str = DEMO_INCREMENT_DATE) -> DataFrame:
    return sampling.sample_rekey(dataset_rows(spark, sf_dir), date_yyyymmdd, n, seed)


def preview_sink(spark: SparkSession, sf_dir: str, table: str = "order_reviews") -> DataFrame:
    """Write the 50-row CSV preview of a landed table and return its rows."""
    lake = Lake(work_dir(spark, "preview_sink"))
    df = Tables(spark, sf_dir)[table]
    return lake_io.preview_sink(df, lake.zone("preview", "raw", table), ["order_id", "review_id"])


def validate_table(spark: SparkSession, sf_dir: str, table: str = "shop_orders",
                   required: list[str] | None = None) -> DataFrame:
    return quality.validate_table(Tables(spark, sf_dir)[table], required or ["order_id"])


def validate_ranges(spark: SparkSession, sf_dir: str, source: str = "orders") -> DataFrame:
    t = Tables(spark, sf_dir)
    rows = (quality.order_line_days(t.order_items, t.shop_orders) if source == "orders"
            else quality.increment_days(t.increment_rows))
    return quality.range_violations(rows)


def staging_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    lake = ensure_initial_dataset(spark, sf_dir)
    return spark.read.parquet(lake.zone("quality", "staging_gate"))


def raw_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return lake_io.raw_ingest(spark, sf_dir, Lake(work_dir(spark, "raw_ingest")))


def file_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return inc.file_manifest(Tables(spark, sf_dir).increment_rows)


# ---------------------------------------------------------------- increments and the dataset

def increment_routing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route the inbox with the state of the initial build; rejected rows go to the quarantine."""
    state = tx.TransactionState.load(spark, ensure_initial_dataset(spark, sf_dir).zone("state", "transactions"))
    routed, rejected = inc.route_increment(Tables(spark, sf_dir).increment_rows, state)
    lake_io.parquet_sink(rejected, Lake(work_dir(spark, "increment_routing")).zone("quarantine"))
    return routed.select(*inc.ROUTED_COLUMNS)


def load_increments(spark: SparkSession, sf_dir: str, lake: Lake) -> DataFrame:
    """One incremental load of the inbox into a lake over the initial batch."""
    state = tx.TransactionState.load(spark, lake.layers("state")[0] + "/transactions")
    return inc.incremental_load(spark, Tables(spark, sf_dir).increment_rows, lake, state)


def incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_increments(spark, sf_dir, lake_over_initial(spark, sf_dir, "incremental_load"))


def key_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    lake = lake_over_initial(spark, sf_dir, "key_index")
    load_increments(spark, sf_dir, lake)
    return inc.key_index(spark, lake)


def dataset_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    lake = lake_over_initial(spark, sf_dir, "dataset_scan")
    load_increments(spark, sf_dir, lake)
    scanned = lake_io.dataset_scan(spark, *lake.layers("dataset"))
    return scanned.select("batch_id", *assemble.FINAL_COLUMNS, "file_name", "price", "freight_value", "freight_ratio")


# ---------------------------------------------------------------- scoring stream and monitoring

def decode_requests(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Decode the request topic read as a stream from its first message; error rows also go
    to the error output.  With the ``out`` folder of an earlier run only new messages are read."""
    out = out or work_dir(spark, "decode_requests")
    decoded = rq.decode_requests(rq.request_stream(spark, Tables(spark, sf_dir).path("score_requests")))
    q = (decoded.writeStream.format("parquet").option("path", f"{out}/decoded")
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    result = spark.read.parquet(f"{out}/decoded")
    result.where(F.col("status") == "error").select("msg_offset", "reason").write.mode("overwrite").parquet(
        f"{out}/errors")
    return result.select(*rq.DECODED_COLUMNS)


def stream_score(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Answer the request topic; with the ``out`` folder of an earlier run only new messages are answered."""
    out = out or work_dir(spark, "stream_score")
    rq.demo_model().save(spark, f"{out}/model")
    paths = rq.run_stream_score(spark, Tables(spark, sf_dir).path("score_requests"), out,
                                rq.LinearModel.load(spark, f"{out}/model"))
    return rq.read_responses(spark, paths)


def served_model_stream(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Serve the logistic run: publish the dataset's rows as feature requests and answer them as a stream.
    With the ``out`` folder of an earlier run nothing is published or answered again."""
    out = out or work_dir(spark, "served_model")
    model, names = saved_run(spark, sf_dir, "logistic")
    runs_root = ensure_initial_dataset(spark, sf_dir).zone("runs")
    serving.ServedModel.of_run(ex.load_run_features(spark, runs_root, "logistic")[0], names, model).save(spark, f"{out}/model")
    served = serving.ServedModel.load(spark, f"{out}/model")
    if not lake_io.path_exists(spark, f"{out}/requests/_SUCCESS"):
        sent = rq.encode_requests(served.feature_rows(dataset_rows(spark, sf_dir), ["order_id", "review_id"]))
        sent.write.mode("overwrite").json(f"{out}/requests")
    paths = rq.answer_stream(rq.message_files(spark, f"{out}/requests"), f"{out}/answers", served.linear())
    return rq.read_responses(spark, paths).select("id", "prediction")


def status_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = work_dir(spark, "status_counts")
    decoded = rq.decode_requests(rq.request_stream(spark, Tables(spark, sf_dir).path("score_requests")))
    return mon.run_status_counts(spark, decoded, out)


def scored_rows_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mon.scored_rows_rate(rq.decode_requests(Tables(spark, sf_dir).score_requests).join(
        Tables(spark, sf_dir).score_requests.select("msg_offset", "msg_timestamp"), "msg_offset"))


def request_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mon.request_rate(Tables(spark, sf_dir).request_log)


def latency_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mon.latency_histogram(Tables(spark, sf_dir).request_log)


def histogram_quantile(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mon.histogram_quantile(mon.latency_histogram(Tables(spark, sf_dir).request_log))


def latency_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mon.latency_summary(Tables(spark, sf_dir).request_log)


def latency_running_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mon.latency_running_totals(Tables(spark, sf_dir).request_log)


def latency_percentiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    return mon.latency_percentiles_approx(Tables(spark, sf_dir).request_log)


# ---------------------------------------------------------------- evaluation on stand-in scores

def _stand_in(spark: SparkSession, sf_dir: str) -> DataFrame:
    return metrics.stand_in_scores(dataset_rows(spark, sf_dir))


def binary_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    return metrics.binary_metrics(_stand_in(spark, sf_dir))


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    return metrics.roc_auc(_stand_in(spark, sf_dir))


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    return metrics.roc_curve(_stand_in(spark, sf_dir))


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_stand_in(spark, sf_dir))


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return metrics.classification_report(_stand_in(spark, sf_dir))


# ---------------------------------------------------------------- model training and scoring

def _labelled_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dataset_rows(spark, sf_dir)


def _training_set(spark: SparkSession, sf_dir: str) -> ex.TrainingSet:
    return ex.training_set(_labelled_rows(spark, sf_dir))


def feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    with _training_set(spark, sf_dir) as ts:
        ts.spec.save(spark, f"{work_dir(spark, 'feature_matrix')}/feature_spec")
        feats = F.array(*[F.col(pp._q(n)) for n in ts.spec.names])
        return ts.prepared.select("order_id", "review_id", "label", *pp.filled_features(ts.spec, ts.spec.names)).select(
            "order_id", "review_id", "label", feats.alias("features"))


def drop_constant(spark: SparkSession, sf_dir: str) -> DataFrame:
    with _training_set(spark, sf_dir) as ts:
        return spark.createDataFrame(list(ts.spec.constants.items()), "feature string, value double")


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pp.stratified_split(_labelled_rows(spark, sf_dir)).select("order_id", "review_id", "label", "split")


def standard_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    with _training_set(spark, sf_dir) as ts:
        pp.scaled_rows(ts.prepared, ts.spec).write.mode("overwrite").partitionBy("split").parquet(
            f"{work_dir(spark, 'standard_scale')}/scaled")
        return spark.createDataFrame([(n, ts.spec.means[n], ts.spec.stds[n]) for n in ts.spec.kept],
                                     "feature string, mean double, std double")


def anova_select(spark: SparkSession, sf_dir: str, k: int = 30) -> DataFrame:
    with _training_set(spark, sf_dir) as ts:
        f = pp.anova_f(pp.scaled_rows(ts.prepared.where(F.col("split") == "train"), ts.spec), ts.spec.kept)
        chosen = set(pp.select_top_k(f, ts.spec.kept, k))
        return spark.createDataFrame([(n, f[n], n in chosen) for n in ts.spec.kept],
                                     "feature string, f_score double, selected boolean")


def balanced_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    with _training_set(spark, sf_dir) as ts:
        return spark.createDataFrame([(k, v[0], v[1]) for k, v in sorted(ts.weights.items())],
                                     "label int, rows bigint, weight double")


def _run(spark: SparkSession, sf_dir: str, model_name: str, params: dict | None = None, run_name: str | None = None) -> DataFrame:
    """Train a preset and record the run in the runs table of this input."""
    runs_root = ensure_initial_dataset(spark, sf_dir).zone("runs")
    with _training_set(spark, sf_dir) as ts:
        return ex.train_and_evaluate(spark, ts, run_name or model_name, model_name, dict(params or md.PRESETS[model_name]), runs_root)


def saved_run(spark: SparkSession, sf_dir: str, model_name: str, retrain: bool = False) -> tuple[PipelineModel, list[str]]:
    """The preset's run in the input's shared lake: trained (and recorded with its metrics
    and artifacts) when missing or when ``retrain``, otherwise reloaded from its artifact."""
    runs_root = ensure_initial_dataset(spark, sf_dir).zone("runs")
    if retrain or model_name not in ex.recorded_runs(spark, runs_root):
        with _training_set(spark, sf_dir) as ts:
            ex.train_and_evaluate(spark, ts, model_name, model_name, dict(md.PRESETS[model_name]), runs_root)
    return ex.load_run_model(spark, runs_root, model_name), ex.load_run_features(spark, runs_root, model_name)[1]


def _coefficients(spark: SparkSession, sf_dir: str, model_name: str, retrain: bool = True) -> DataFrame:
    model, names = saved_run(spark, sf_dir, model_name, retrain)
    return spark.createDataFrame(md.coefficients(model, names), "feature string, coefficient double")


def logistic_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _coefficients(spark, sf_dir, "logistic")


def selected_logistic_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _coefficients(spark, sf_dir, "selected_logistic")


def random_forest_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _run(spark, sf_dir, "random_forest")


def boosted_trees_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _run(spark, sf_dir, "boosted_trees")


def deep_boosted_trees_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _run(spark, sf_dir, "deep_boosted_trees")


def balanced_forest_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _run(spark, sf_dir, "balanced_forest")


def train_and_evaluate(spark: SparkSession, sf_dir: str, model_name: str = "logistic",
                       params: dict | None = None, run_name: str = "logistic-trial") -> DataFrame:
    return _run(spark, sf_dir, model_name, params, run_name)


def _grid_root(spark: SparkSession, sf_dir: str) -> str:
    """The grid's runs in the lake of this input: a stopped grid resumes, changed data starts anew."""
    return ensure_initial_dataset(spark, sf_dir).zone("grid")


def experiment_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ex.experiment_grid(spark, None, _grid_root(spark, sf_dir), training=lambda: _training_set(spark, sf_dir))


def leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the recorded runs; without any, the two logistic presets are trained first."""
    runs_root = ensure_initial_dataset(spark, sf_dir).zone("runs")
    if not ex.recorded_runs(spark, runs_root):
        for name in ("logistic", "selected_logistic"):
            saved_run(spark, sf_dir, name)
    return ex.leaderboard(ex.read_runs(spark, runs_root))


def validation_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    with _training_set(spark, sf_dir) as ts:
        return ex.validation_curve(spark, ts)


def feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ex.feature_importance(_coefficients(spark, sf_dir, "logistic", retrain=False))


def tree_importance(spark: SparkSession, sf_dir: str, model_name: str = "random_forest") -> DataFrame:
    """The features that a tree preset relies on most; its saved run is used if there is one."""
    return spark.createDataFrame(ex.tree_importance(*saved_run(spark, sf_dir, model_name)), "rank int, feature string, importance double")


def rolling_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return backtest.rolling_backtest(dataset_rows(spark, sf_dir), Tables(spark, sf_dir))


def early_warning_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    t, lake = Tables(spark, sf_dir), ensure_initial_dataset(spark, sf_dir)
    with _training_set(spark, sf_dir) as ts:
        model = early_warning.fit_early_model(ts)
    rollup = assemble.order_rollup(spark.read.parquet(lake.zone("staging", "transactions")))
    distance = rel.order_distance(t.order_items, t.shop_orders, t.shoppers, t.merchants, t.geo_points)
    features = early_warning.order_features(rollup, distance, dataset_rows(spark, sf_dir))
    return early_warning.early_warning_scores(model, early_warning.unscored_orders(t.shop_orders, t.order_reviews), features)


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the inbox with the initial transaction features, whose profile is saved beside them."""
    lake = ensure_initial_dataset(spark, sf_dir)
    path = lake.zone("state", "profile")
    if not lake_io.path_exists(spark, f"{path}/_SUCCESS"):
        numeric = [*tx.DAY_COLUMNS, "is_late_delivery", *tx.CALENDAR_COLUMNS, "price", "freight_value", "freight_ratio"]
        drift.fit_profile(spark.read.parquet(lake.zone("staging", "transactions")), numeric, tx.LEVEL_COLUMNS).save(spark, path)
    state = tx.TransactionState.load(spark, lake.zone("state", "transactions"))
    return drift.feature_drift(drift.FeatureProfile.load(spark, path), inc.increment_routing(Tables(spark, sf_dir).increment_rows, state))


def model_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the logistic run, save it, reload it by path and by run id, and score the test
    split with the in-memory and both reloaded models."""
    with _training_set(spark, sf_dir) as ts:
        runs_root = work_dir(spark, "runs")
        model, _ = ex.fit_run(ts, "logistic", dict(md.PRESETS["logistic"]))
        path = f"{runs_root}/artifacts/roundtrip/model"
        model.write().overwrite().save(path)
        by_path = PipelineModel.load(path)
        by_id = ex.load_run_model(spark, runs_root, "roundtrip")
        test = ts.rows.where(F.col("split") == "test")
        keys = ["order_id", "review_id", "class_rank"]
        before = md.score(model, test, keys).select(*keys, F.col("score").alias("p_before"))
        after = md.score(by_path, test, keys).select(*keys, F.col("score").alias("p_after"))
        again = md.score(by_id, test, keys).select(*keys, F.col("score").alias("p_by_id"))
        # written, so that neither the check nor the caller scores the rows again
        before.join(after, keys).join(again, keys).write.parquet(f"{runs_root}/scores")
        out = spark.read.parquet(f"{runs_root}/scores")
        mismatch = out.where((F.col("p_after") != F.col("p_before")) | (F.col("p_by_id") != F.col("p_before"))).count()
        if mismatch:
            raise AssertionError(f"{mismatch} rows score differently after reloading")
        return out.select("order_id", "review_id", "p_before", "p_after")


def batch_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the labelled dataset, read in place, with the saved logistic model."""
    model, _ = saved_run(spark, sf_dir, "logistic")
    scored = md.score(model, dataset_rows(spark, sf_dir), ["order_id", "review_id"])
    return scored.select("order_id", "review_id", F.col("score").cast("float").alias("probability"),
                         F.col("prediction").cast("int").alias("prediction"))


def encode_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish feature-matrix rows as request messages (written to the request sink)."""
    msgs = rq.encode_requests(feature_matrix(spark, sf_dir))
    out = work_dir(spark, "encode_requests")
    msgs.write.mode("overwrite").json(f"{out}/requests")
    return spark.read.schema("key string, value string").json(f"{out}/requests")


def daily_feature_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    lake = Lake(work_dir(spark, "daily_feature_build"))
    return daily.daily_feature_build(spark, sf_dir, lake, Tables(spark, sf_dir).increment_rows)


def seller_history_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return history.seller_history_features(Tables(spark, sf_dir))


def freight_by_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return commerce.freight_by_distance(Tables(spark, sf_dir))


def complaint_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tr.complaint_terms(Tables(spark, sf_dir).order_reviews)


def seller_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.seller_scorecard(Tables(spark, sf_dir))


def category_satisfaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.category_satisfaction(Tables(spark, sf_dir))


def state_delivery_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rp.state_delivery_performance(Tables(spark, sf_dir))


def monthly_category_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return commerce.monthly_category_sales(Tables(spark, sf_dir))


def buyer_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    return commerce.buyer_retention(Tables(spark, sf_dir))


def delivery_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return commerce.delivery_stages(Tables(spark, sf_dir))
