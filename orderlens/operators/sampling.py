"""Reproducible sampling and re-keying, independent of partitioning.

Rows are ranked by md5('<seed>:<key values>') and then by the key itself; taking the
first n is a bounded top-n (``TakeOrderedAndProject``), so no task ever holds more than n
rows and the result does not change under repartitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def sample_order(keys: list[str], seed: int = 42) -> list:
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys]))
    return [digest, *[F.col(k) for k in keys]]


def sample_n(df: DataFrame, n: int = 400, keys: list[str] | None = None, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, reproducible from the seed."""
    keys = keys or ["review_id", "order_id"]
    return df.orderBy(*sample_order(keys, seed)).limit(n)


def sample_n_sql(table: str, columns: list[str], keys: list[str], n: int = 400, seed: int = 42) -> str:
    key = " || ':' || ".join(f"{k}::VARCHAR" for k in keys)
    return (f"SELECT {', '.join(columns)} FROM {table} "
            f"ORDER BY md5('{seed}:' || {key}), {', '.join(keys)} LIMIT {n}")


def sample_rekey(df: DataFrame, date_yyyymmdd: str, n: int = 400, seed: int = 42,
                 keys: list[str] | None = None) -> DataFrame:
    """A sample as in ``sample_n`` whose order_id becomes inc-<date>-<six-digit counter>,
    counting up from 000000 in sample order; other columns unchanged."""
    keys = keys or ["order_id", "review_id"]
    order = sample_order(keys, seed)
    picked = df.withColumn("_o", F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)])).orderBy("_o").limit(n)
    # the numbering window sees at most n rows
    numbered = picked.withColumn("_rank", F.row_number().over(Window.orderBy("_o")) - 1)
    new_id = F.concat(F.lit(f"inc-{date_yyyymmdd}-"), F.format_string("%06d", F.col("_rank")))
    return numbered.withColumn("order_id", new_id).select(*df.columns)


def _review_columns() -> list[str]:
    from orderlens.schemas import SOURCE_SCHEMAS
    return [f.name for f in SOURCE_SCHEMAS["order_reviews"].fields]


# DuckDB twin of the default review sample (400 rows, seed 42).
SAMPLE_N_SQL = sample_n_sql("order_reviews", _review_columns(), ["review_id", "order_id"])


def _rekey_sql(n: int = 400, seed: int = 42, date_yyyymmdd: str = "20231001") -> str:
    from orderlens.plans.assemble import FINAL_COLUMNS, FINAL_DATASET_SQL
    rest = ", ".join(c for c in FINAL_COLUMNS if c != "order_id")
    return f"""
WITH s AS (SELECT * FROM ({FINAL_DATASET_SQL})
           ORDER BY md5('{seed}:' || order_id || ':' || review_id), order_id, review_id LIMIT {n}),
r AS (SELECT *, row_number() OVER (ORDER BY md5('{seed}:' || order_id || ':' || review_id), order_id, review_id) - 1
                AS k FROM s)
SELECT 'inc-{date_yyyymmdd}-' || lpad(k::VARCHAR, 6, '0') AS order_id, {rest} FROM r"""


# DuckDB twin of the default demo increment (400 rows, seed 42).
SAMPLE_REKEY_SQL = _rekey_sql()
