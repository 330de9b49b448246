"""Ordered scans within a key that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a key to one task;
a long-running session (or one of a handful of clusters) then becomes one huge task. The
scan here splits each hot key into buckets of consecutive ``order`` ranges, runs the window
inside each bucket, and stitches bucket edges exactly:

* the neighbour of a bucket's first (last) row is the last (first) row of the previous
  (next) non-empty bucket;
* a running sum continues from the total of earlier buckets;
* a running maximum continues from the maximum of earlier buckets.

Only keys that were split need edges. Their edge values come from one summary row per
bucket, built by a map-side aggregate of the hot rows, so the extra shuffle moves a few rows
per bucket. Hot keys are found with one aggregation: the table of hot keys has at most
``rows / rows_per_bucket`` rows and the table of their bucket edges at most twice that,
so adaptive
execution can broadcast both, after checking their size. A key that is not hot keeps one bucket and is scanned by a
plain window, as before; when no key is hot, adaptive execution drops the extra joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_P = "__sq_"
_BUCKET = _P + "bucket"
_FIRST = _P + "first"
_LAST = _P + "last"
_HOT = _P + "hot"

# A task holds a bucket several times over where scans follow each other, some 400 bytes a row.
DEFAULT_ROWS_PER_BUCKET = 250_000
# Session setting that overrides the default: rows a key may hold before it is split.
HOT_KEY_ROWS_CONF = "pollwise.hotKeyRows"


def hot_key_rows(df: DataFrame, default: int) -> int:
    """Rows per key above which a key counts as hot, from the session setting or ``default``."""
    value = df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, None)
    return int(value) if value else default


def _assign_buckets(df: DataFrame, key: str, order: str, rows_per_bucket: int) -> DataFrame:
    stats = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("__sq_n"), F.min(order).alias("__sq_lo"), F.max(order).alias("__sq_hi"))
    hot = (
        stats.where(F.col("__sq_n") > rows_per_bucket)
        .select(
            key, "__sq_lo",
            F.greatest(
                F.lit(1).cast("bigint"),
                F.ceil((F.col("__sq_hi") - F.col("__sq_lo") + 1) / F.ceil(F.col("__sq_n") / F.lit(rows_per_bucket))),
            ).cast("bigint").alias("__sq_width"),
        )
    )
    # At most rows / rows_per_bucket keys can be hot, so this side is small by construction.
    joined = df.join(hot, on=key, how="left")
    bucket = F.when(F.col("__sq_width").isNull(), F.lit(0).cast("bigint")).otherwise(
        F.floor((F.col(order) - F.col("__sq_lo")) / F.col("__sq_width")).cast("bigint"))
    return joined.withColumn(_BUCKET, bucket).withColumn(_HOT, F.col("__sq_width").isNotNull()).drop(
        "__sq_lo", "__sq_width")


def sequence_scan(
    df: DataFrame,
    key: str,
    order: str,
    *,
    lag: Sequence[str] = (),
    lead: Sequence[str] = (),
    running_sum: Mapping[str, Column] | None = None,
    running_max: Mapping[str, Column] | None = None,
    rows_per_bucket: int | None = None,
    distinct_on: str | None = None,
) -> DataFrame:
    """Add, per row and in ``order`` within ``key``:

    * ``prev_<c>`` for each ``c`` in ``lag`` (value of the previous row, null for the first),
    * ``next_<c>`` for each ``c`` in ``lead`` (value of the next row, null for the last),
    * each ``running_sum`` name: sum of its expression over rows up to and including this one,
    * each ``running_max`` name: maximum of its expression over rows up to this one.

    ``order`` must be a non-null integral column. Running sums and maxima allow equal
    ``order`` values in one key (taken in an arbitrary order); ``lag`` and ``lead`` need
    ``order`` unique within a key, apart from copies removed by ``distinct_on``.
    ``rows_per_bucket`` defaults to the session setting ``pollwise.hotKeyRows``, else
    250,000.

    With ``distinct_on``, rows equal in that column are copies (same key and order) and are
    kept once; the copies meet in the scan's own shuffle, so removing them costs no extra
    exchange, and grouping them by (key, bucket, order, id) leaves the rows sorted the way
    the window needs.
    """
    if rows_per_bucket is None:
        rows_per_bucket = hot_key_rows(df, DEFAULT_ROWS_PER_BUCKET)
    sums = dict(running_sum or {})
    maxes = dict(running_max or {})
    bucketed = _assign_buckets(df, key, order, rows_per_bucket)
    for name, expr in {**sums, **maxes}.items():
        bucketed = bucketed.withColumn(f"__sq_v_{name}", expr)
    base = bucketed
    if distinct_on:
        base = base.repartition(key, _BUCKET).dropDuplicates([key, _BUCKET, order, distinct_on])

    w = Window.partitionBy(key, _BUCKET).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = base.withColumn(_FIRST, F.lag(order).over(w).isNull()).withColumn(
        _LAST, F.lead(order).over(w).isNull())
    for c in lag:
        scanned = scanned.withColumn(f"__sq_in_prev_{c}", F.lag(c).over(w))
    for c in lead:
        scanned = scanned.withColumn(f"__sq_in_next_{c}", F.lead(c).over(w))
    for name in sums:
        scanned = scanned.withColumn(f"__sq_in_{name}", F.sum(f"__sq_v_{name}").over(upto))
    for name in maxes:
        scanned = scanned.withColumn(f"__sq_in_{name}", F.max(f"__sq_v_{name}").over(upto))

    # One summary row per bucket of a hot key: its first-row values, last-row values and
    # totals. A key that was not split has one bucket and needs no carry. Copies change
    # none of these except sums, so unless copies must be summed away the summary is a
    # map-side aggregate of the hot rows and moves only a few rows per bucket.
    hot_rows = bucketed.where(F.col(_HOT))
    if not (distinct_on and sums):
        edge_aggs = [F.count(F.lit(1)).alias("__sq_rows")]
        for c in lead:
            edge_aggs.append(F.min_by(F.col(c), F.col(order)).alias(f"__sq_first_{c}"))
        for c in lag:
            edge_aggs.append(F.max_by(F.col(c), F.col(order)).alias(f"__sq_last_{c}"))
        for name in sums:
            edge_aggs.append(F.sum(f"__sq_v_{name}").alias(f"__sq_tot_{name}"))
        for name in maxes:
            edge_aggs.append(F.max(f"__sq_v_{name}").alias(f"__sq_tot_{name}"))
        edges = hot_rows.groupBy(key, _BUCKET).agg(*edge_aggs)
    else:
        edge_aggs = [F.max(F.when(F.col(_FIRST), F.lit(1))).alias("__sq_has")]
        for c in lead:
            edge_aggs.append(F.max_by(F.col(c), F.when(F.col(_FIRST), F.col(order))).alias(f"__sq_first_{c}"))
        for c in lag:
            edge_aggs.append(F.max_by(F.col(c), F.when(F.col(_LAST), F.col(order))).alias(f"__sq_last_{c}"))
        for name in list(sums) + list(maxes):
            edge_aggs.append(F.max_by(F.col(f"__sq_in_{name}"), F.when(F.col(_LAST), F.col(order)))
                             .alias(f"__sq_tot_{name}"))
        edges = scanned.where(F.col(_HOT) & (F.col(_FIRST) | F.col(_LAST))).groupBy(key, _BUCKET).agg(*edge_aggs)

    wb = Window.partitionBy(key).orderBy(_BUCKET)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    carry = [key, _BUCKET]
    carry_cols = []
    for c in lag:
        carry_cols.append(F.lag(f"__sq_last_{c}").over(wb).alias(f"__sq_carry_prev_{c}"))
    for c in lead:
        carry_cols.append(F.lead(f"__sq_first_{c}").over(wb).alias(f"__sq_carry_next_{c}"))
    for name in sums:
        carry_cols.append(F.sum(f"__sq_tot_{name}").over(before).alias(f"__sq_carry_{name}"))
    for name in maxes:
        carry_cols.append(F.max(f"__sq_tot_{name}").over(before).alias(f"__sq_carry_{name}"))
    if not carry_cols:
        carry_cols.append(F.lit(None).alias("__sq_carry_none"))
    carries = edges.select(*carry, *carry_cols)

    # Hot keys have at most 2 * rows / rows_per_bucket buckets in all, so adaptive
    # execution can broadcast the carries and leave the scanned rows where they are.
    out = scanned.join(carries, on=[key, _BUCKET], how="left")
    for c in lag:
        out = out.withColumn(f"prev_{c}", F.when(F.col(_FIRST), F.col(f"__sq_carry_prev_{c}"))
                             .otherwise(F.col(f"__sq_in_prev_{c}")))
    for c in lead:
        out = out.withColumn(f"next_{c}", F.when(F.col(_LAST), F.col(f"__sq_carry_next_{c}"))
                             .otherwise(F.col(f"__sq_in_next_{c}")))
    for name in sums:
        out = out.withColumn(name, F.col(f"__sq_in_{name}") + F.coalesce(F.col(f"__sq_carry_{name}"), F.lit(0)))
    for name in maxes:
        out = out.withColumn(name, F.greatest(F.col(f"__sq_in_{name}"), F.col(f"__sq_carry_{name}")))
    helper = [c for c in out.columns if c.startswith(_P)]
    return out.drop(*helper)


def next_marked(df: DataFrame, key: str, at: str, ids: Sequence[str], mark: Column, name: str) -> DataFrame:
    """Add ``name``: the first row of the same ``key`` with ``mark`` that is at or after each row in
    the order of (``at``, ``*ids``), as a struct of these columns; null where there is none.

    ``at`` is a timestamp and the ``ids`` are integers that tell equal times apart. Rows are read
    from last to first. At one instant the marked rows come last, so that the others only take
    over marks of later instants; marks of their own instant are looked up among its rows."""
    micros = F.unix_micros(at)
    same_instant = Window.partitionBy(key, at).orderBy(*ids).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = df.withColumn("_mark", mark).withColumn("_own", F.min(F.when(F.col("_mark"), F.struct(at, *ids))).over(same_instant))
    rows = rows.withColumn("_o", -2 * micros + F.col("_mark").cast("int"))
    later = F.when(F.col("_mark"), F.struct((-micros).alias(at), *((-F.col(i)).alias(i) for i in ids)))
    found = sequence_scan(rows, key, "_o", running_max={"_later": later})
    read_back = F.struct(F.timestamp_micros(-F.col(f"_later.{at}")).alias(at), *((-F.col(f"_later.{i}")).alias(i) for i in ids))
    return found.withColumn(name, F.coalesce("_own", F.when(F.col("_later").isNotNull(), read_back))).drop("_mark", "_own", "_o", "_later")
