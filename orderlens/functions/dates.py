"""Timestamp parsing and elapsed-time expressions (JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_ts(c: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' → timestamp_ntz; any other string (junk, other formats,
    impossible dates) → NULL."""
    c = F.col(c) if isinstance(c, str) else c
    parsed = F.try_to_timestamp(c, F.lit(TS_FORMAT)).cast("timestamp_ntz")
    return F.when(c.rlike(TS_PATTERN), parsed)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """end − start in microseconds (NULL if either side is NULL)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def floor_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed days rounded down, so two hours before is −1 and two hours after is 0."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_DAY)).cast("bigint")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed fractional hours."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def delivery_columns(purchase: str = "order_purchase_timestamp",
                     delivered: str = "order_delivered_customer_date",
                     estimated: str = "order_estimated_delivery_date") -> dict[str, Column]:
    """delivery_days, estimated_days, delivery_delay_days and is_late_delivery over parsed
    timestamp columns."""
    dd = floor_days(purchase, delivered)
    ed = floor_days(purchase, estimated)
    delay = dd - ed
    return {
        "delivery_days": dd,
        "estimated_days": ed,
        "delivery_delay_days": delay,
        "is_late_delivery": F.when(delay > 0, 1).otherwise(0).cast("int"),
    }


def calendar_columns(purchase: str = "order_purchase_timestamp") -> dict[str, Column]:
    """Day of week (Monday 0), month and hour of the purchase."""
    return {
        "purchase_dayofweek": F.weekday(purchase).cast("int"),
        "purchase_month": F.month(purchase).cast("int"),
        "purchase_hour": F.hour(purchase).cast("int"),
    }
