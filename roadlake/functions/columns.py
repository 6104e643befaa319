"""Scalar column functions of the fleet jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = "rowkeyid"
KEY_SEPARATOR = "|"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Turn every '-' in column names into '_', keeping case and order.

    Two columns that become equal would make later writes ambiguous, so that
    raises instead of returning a frame.
    """
    new = [c.replace("-", "_") for c in df.columns]
    seen: dict[str, str] = {}
    for old, name in zip(df.columns, new):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {old!r} both become {name!r}")
        seen[name] = old
    return df.toDF(*new)


def composite_key(first: str | Column, second: str | Column, sep: str = KEY_SEPARATOR) -> Column:
    """Decimal text of two key parts joined by ``sep``; null when either part is null."""
    return F.concat(_col(first).cast("string"), F.lit(sep), _col(second).cast("string"))


def with_composite_key(df: DataFrame, first: str, second: str, key: str = ROW_KEY) -> DataFrame:
    return df.withColumn(key, composite_key(first, second))


def utc_text(ts: str | Column) -> Column:
    """Render a timestamp as UTC text 'YYYY-MM-DD HH:MM:SS[.fraction]'.

    The fraction is shown only when non-zero and without trailing zeros.
    The result does not depend on the session time zone: the seconds since 1970
    are added to a clock without a zone, then cast to text.
    """
    seconds = (F.unix_micros(_col(ts).cast("timestamp")).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return wall.cast("string")


def timestamp_to_text(df: DataFrame, column: str) -> DataFrame:
    """Replace a timestamp column by its UTC text, in place."""
    return df.withColumn(column, utc_text(column))


def replace_value(c: str | Column, old: str, new: str, keep_others: bool = True) -> Column:
    """Replace a whole value equal to ``old`` ignoring case by ``new``.

    With ``keep_others`` every other value (and null) is kept; without it,
    everything that does not match becomes null.
    """
    col = _col(c)
    hit = F.lower(col) == F.lower(F.lit(old))
    expr = F.when(hit, F.lit(new))
    return expr.otherwise(col) if keep_others else expr


def json_payload(columns: Iterable[str]) -> Column:
    """Pack columns into one JSON object of strings, members in the given order.

    A null member is omitted, so an all-null row gives '{}'.
    """
    return F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns]))


def payload_text(c: str | Column = "value") -> Column:
    """Decode message bytes as UTF-8 text without parsing them."""
    return _col(c).cast("string")


def contains_ignore_case(c: str | Column, text: str) -> Column:
    """True when the lower-cased value contains the lower-cased text; null never matches."""
    return F.lower(_col(c)).contains(F.lower(F.lit(text)))
