"""Equi-joins that stay balanced when one key holds a large share of the big side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from pollwise.operators.sequence import hot_key_rows

DEFAULT_HOT_ROWS = 2_000_000
_SALT, _SALTS, _HOT_KEY = "__sj_salt", "__sj_salts", "__sj_key"


def skew_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
              hot_rows: int | None = None) -> DataFrame:
    """Join ``big`` to ``small`` on ``key``, spreading hot keys over several tasks.

    A key with ``n > hot_rows`` rows in ``big`` is hot and gets ``ceil(n / hot_rows)`` salts:
    each of its ``big`` rows takes one salt from a hash of the row, and its ``small`` rows
    are repeated once per salt, so the join on (key, salt) sends at most about ``hot_rows``
    rows of one key to a task. There are at most ``rows(big) / hot_rows`` hot keys, so the
    table of hot keys is small, and the repeated ``small`` rows number at most
    ``rows(big) / hot_rows`` times the rows ``small`` holds per key. A null key never
    matches; when it is hot its rows are spread the same way.

    ``how`` is 'inner' or 'left'. ``hot_rows`` defaults to the session setting
    ``pollwise.hotKeyRows``, else 2,000,000.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if hot_rows is None:
        hot_rows = hot_key_rows(big, DEFAULT_HOT_ROWS)
    hot = (
        big.groupBy(F.col(key).alias(_HOT_KEY)).agg(F.count(F.lit(1)).alias("__sj_n"))
        .where(F.col("__sj_n") > hot_rows)
        .select(_HOT_KEY, F.ceil(F.col("__sj_n") / F.lit(hot_rows)).cast("int").alias(_SALTS))
    )
    hot_b = hot
    hashable = [F.col(f.name) for f in big.schema.fields if not isinstance(f.dataType, MapType)]
    row_hash = F.xxhash64(*hashable)
    salted_big = (
        big.join(hot_b, big[key].eqNullSafe(hot_b[_HOT_KEY]), "left")
        .withColumn(_SALT, F.when(F.col(_SALTS).isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col(_SALTS)).cast("int")))
        .drop(_HOT_KEY, _SALTS)
    )
    salted_small = (
        small.join(hot_b, small[key] == hot_b[_HOT_KEY], "left")
        .withColumn(_SALT, F.explode(F.when(F.col(_SALTS).isNull(), F.array(F.lit(0)))
                                     .otherwise(F.sequence(F.lit(0), F.col(_SALTS) - 1))))
        .drop(_HOT_KEY, _SALTS)
    )
    return salted_big.join(salted_small, on=[key, _SALT], how=how).drop(_SALT)
