"""Column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def bounded_hash(id_col: Column, salt: int, modulus: int) -> Column:
    """``|hash(id + salt)| mod modulus`` as an int.

    ``hash`` of a bigint is Spark's 32-bit Murmur3 with seed 42. The hash is
    widened to bigint before ``abs`` so that the smallest int cannot overflow.
    """
    hashed = F.hash(id_col.cast("bigint") + F.lit(salt).cast("bigint")).cast("bigint")
    return (F.abs(hashed) % F.lit(modulus)).cast("int")


def cycle(id_col: Column, values: Sequence[str]) -> Column:
    """The item of ``values`` at position ``id mod len(values)``."""
    return F.array(*[F.lit(v) for v in values])[(id_col % F.lit(len(values))).cast("int")]


def utc_instant(moment: datetime) -> Column:
    """A timestamp literal for an instant, independent of any time zone setting."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    micros = (moment - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def date_literal(day: date) -> Column:
    return F.to_date(F.lit(day.isoformat()))


def window_start(as_of: datetime, days: int) -> date:
    """First day of a trailing window: the UTC date of ``as_of`` minus ``days``."""
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(timezone.utc)
    return as_of.date() - timedelta(days=days)


def midnight_utc(day: date) -> Column:
    return utc_instant(datetime(day.year, day.month, day.day, tzinfo=timezone.utc))


def whole_hours_between(start: Column, end: Column) -> Column:
    """Whole hours elapsed from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("HOUR", start, end)


def name_part(full_name: Column, position: int) -> Column:
    """Dot-separated part of a ``catalog.schema.table`` name, '' when absent."""
    return F.split_part(full_name, F.lit("."), F.lit(position))


def literal_rows(spark: SparkSession, rows, schema: T.StructType | str) -> DataFrame:
    """A small DataFrame of literal rows, built inside the JVM.

    Unlike ``createDataFrame`` on a Python list, no Python worker is needed
    to evaluate it. Meant for a handful of rows such as row counts or
    configuration records, never for data. ``schema`` is a StructType or DDL.
    """
    struct = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                       for f in struct.fields])
    # One cast of the whole array names and types every field at once.
    values = F.array(*[F.struct(*[F.lit(v) for v in row]) for row in rows])
    return spark.range(1).select(F.inline(values.cast(T.ArrayType(struct))))
