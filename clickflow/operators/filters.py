"""Row filters and row-set operators on event and detail extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.spec import SpecLike, predicate

DEFAULT_LIMIT = 1_000_000


def partition_filter(df: DataFrame, spec: SpecLike | None = None) -> DataFrame:
    """Rows whose folder keys equal every value of a full or partial spec (empty keeps all).

    Values compare exactly: ``'9'`` does not match ``'09'``.  On a partitioned table the
    predicate prunes folders at the scan.
    """
    return df.where(predicate(spec))


def drop_header_rows(df: DataFrame, column: str = "device_id") -> DataFrame:
    """Drop CSV header lines read as data: rows whose ``column`` is null or equals its own name."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != F.lit(column)))


def drop_missing_country(df: DataFrame, column: str = "country") -> DataFrame:
    """Drop rows whose country is null or the empty string; any other text stays."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != F.lit("")))


def country_filter(df: DataFrame, code: str = "za", column: str = "country") -> DataFrame:
    """Rows of one country by exact, case-sensitive code (``'ZA'`` and ``'za '`` differ)."""
    return df.where(F.col(column) == F.lit(code))


def bbox_filter(
    df: DataFrame,
    west: float,
    south: float,
    east: float,
    north: float,
    lon: str = "longitude",
    lat: str = "latitude",
) -> DataFrame:
    """Rows whose numeric coordinates lie inside the box, edges included.

    Null and NaN coordinates fail the test.  The box must satisfy ``west < east`` and
    ``-90 < south < north < 90``.
    """
    from clickflow.operators.geo import check_box

    check_box(west, south, east, north)
    inside = F.col(lon).between(float(west), float(east)) & F.col(lat).between(
        float(south), float(north)
    )
    not_nan = ~F.isnan(F.col(lon)) & ~F.isnan(F.col(lat))
    return df.where(inside & not_nan)


def even_share(df: DataFrame, n: int, total: int) -> DataFrame:
    """At least ``n`` of the ``total`` rows, the same share of every task's rows: at most one more than ``n`` for each task."""
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # the row's place in its task
    # Rows are kept where a multiple of ``total`` lies between place * n and (place + 1) * n, so shares are rounded up.
    return df.where(F.pmod(-place * F.lit(n), F.lit(total)) < F.lit(n))


def limit_rows(df: DataFrame, n: int = DEFAULT_LIMIT) -> DataFrame:
    """Any ``min(n, rows)`` rows.  Which ones is undefined; order first for repeatable output.

    The rows are counted first.  A plain limit would gather up to ``n`` rows of every task in one task.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    if n == 0 or df.isStreaming:
        return df.limit(n)
    total = df.count()
    return df if total <= n else even_share(df, n, total).limit(n)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; nulls compare equal and every column counts."""
    return df.dropDuplicates()
