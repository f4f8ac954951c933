"""Skew-safe ordered scans: running sums, fills and lags over huge partitions.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key into one
task.  The book's natural keys are coarse (a stock pool is a factory and a bar
size, and one pool may hold a third of all rows), so every ordered scan here is
computed in two levels, the classic parallel prefix scan:

1. rows carry a *bucket*: one or more columns that never decrease along the
   scan order inside a key (a range of sale ids, an exact date plus an id range,
   a range of cumulative quantity);
2. a small per-(key, bucket) summary is scanned with a window over buckets
   (its size is the number of buckets, not rows);
3. each row is scanned locally inside its (key, bucket) partition and combined
   with its bucket's carry, joined back by equi-join on (key, bucket).

Results are exact for any bucketing; buckets only decide the parallelism.  The
scan order passed in must be a total order inside each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steelyard.session import SMALL_TASKS, checkpoint_dir, session_settings

UNB_PREC = Window.unboundedPreceding
CUR = Window.currentRow

# Default bucket widths: ids per bucket, and tonnes of cumulative quantity per bucket.
ID_BUCKET_WIDTH = 1 << 20
QTY_BUCKET_WIDTH = 1 << 20


def _cols(xs: Sequence[str | Column]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def value_bucket(value: str | Column, width: int) -> Column:
    """Bucket of fixed ``width`` along a numeric value: ``floor(value / width)``.

    Widths are fixed parameters rather than measured per run, so bucketing
    costs no extra pass over the data and a recomputed task always sees the
    same buckets.  A bucket holds about ``width / spacing`` rows of one key.
    """
    v = value if isinstance(value, Column) else F.col(value)
    return F.floor(v / F.lit(width)).cast("bigint")


def ordered_scan(df: DataFrame, keys: Sequence[str], bucket: Sequence[str],
                 order: Sequence[str | Column], *,
                 sums: Sequence[tuple[str, str, bool]] = (),
                 next_non_null: Sequence[tuple[str, str]] = (),
                 last_non_null: Sequence[tuple[str, str]] = (),
                 previous: Sequence[tuple[str, str]] = (),
                 running_max: Sequence[tuple[str, str]] = (),
                 row_numbers: Sequence[str] = (), keep: bool = True) -> DataFrame:
    """Ordered scans inside each key, split over buckets.

    * ``sums``: ``(value, out, inclusive)`` running sum, inclusive or not of the row.
    * ``next_non_null``: ``(col, out)`` first non-null value at or after the row.
    * ``last_non_null``: ``(col, out)`` last non-null value at or before the row.
    * ``previous``: ``(col, out)`` the value on the previous row, null on the first.
    * ``running_max``: ``(col, out)`` largest value at or before the row.
    * ``row_numbers``: ``out`` 1, 2, 3 ... in scan order.

    ``bucket`` columns must never decrease along ``order`` inside a key; key
    and bucket columns must be non-null (they are equi-join keys).

    ``keep=False`` neither stores the input nor writes the result.  It suits a
    result that is read once and an input that is cheap to read twice.
    """
    keys = list(keys)
    bucket = list(bucket)
    order_cols = _cols(order)
    okey = F.struct(*order_cols)
    part = keys + bucket
    # The input feeds both the bucket summary and the local windows.  It is
    # hash-partitioned on (key, bucket) once and kept (memory, spilling to
    # disk), so neither branch recomputes it and scans stacked on scans stay
    # linear instead of doubling per level.  Lost blocks are recomputed from
    # the (deterministic) lineage.
    if keep:
        with session_settings(df.sparkSession, SMALL_TASKS):  # a kept frame is planned with the settings of this moment
            df = df.repartition(*[F.col(c) for c in part]).persist(StorageLevel.MEMORY_AND_DISK)

    summary_aggs: list[Column] = [F.count(F.lit(1)).alias("_b_n")]
    for value, out, _ in sums:
        summary_aggs.append(F.sum(value).alias(f"_b_sum_{out}"))
    for col, out in next_non_null:
        summary_aggs.append(F.min_by(F.col(col), F.when(F.col(col).isNotNull(), okey)).alias(f"_b_nn_{out}"))
    for col, out in last_non_null:
        summary_aggs.append(F.max_by(F.col(col), F.when(F.col(col).isNotNull(), okey)).alias(f"_b_ln_{out}"))
    for col, out in previous:
        summary_aggs.append(F.max_by(F.col(col), okey).alias(f"_b_pv_{out}"))
    for col, out in running_max:
        summary_aggs.append(F.max(col).alias(f"_b_mx_{out}"))
    summary = df.groupBy(*part).agg(*summary_aggs)

    bw = Window.partitionBy(*keys).orderBy(*bucket)
    before = bw.rowsBetween(UNB_PREC, -1)
    # "From the next bucket on" is scanned in reverse order as a growing frame:
    # a shrinking (unbounded following) frame is recomputed row by row.
    after = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in bucket]).rowsBetween(UNB_PREC, -1)
    carries: list[Column] = [F.coalesce(F.sum("_b_n").over(before), F.lit(0)).alias("_c_n")]
    for value, out, _ in sums:
        carries.append(F.sum(f"_b_sum_{out}").over(before).alias(f"_c_sum_{out}"))
    for col, out in next_non_null:
        carries.append(F.last(f"_b_nn_{out}", ignorenulls=True).over(after).alias(f"_c_nn_{out}"))
    for col, out in last_non_null:
        carries.append(F.last(f"_b_ln_{out}", ignorenulls=True).over(before).alias(f"_c_ln_{out}"))
    for col, out in previous:
        carries.append(F.lag(f"_b_pv_{out}", 1).over(bw).alias(f"_c_pv_{out}"))
    for col, out in running_max:
        carries.append(F.max(f"_b_mx_{out}").over(before).alias(f"_c_mx_{out}"))
    carry = summary.select(*part, *carries)

    lw = Window.partitionBy(*part).orderBy(*order_cols)
    upto = lw.rowsBetween(UNB_PREC, CUR)
    upto_prev = lw.rowsBetween(UNB_PREC, -1)
    from_here = Window.partitionBy(*part).orderBy(*[c.desc() for c in order_cols]).rowsBetween(UNB_PREC, CUR)
    out_df = df.join(carry, part)
    rn = F.row_number().over(lw)
    new_cols: dict[str, Column] = {}
    for value, out, inclusive in sums:
        local = F.sum(value).over(upto if inclusive else upto_prev)
        new_cols[out] = F.coalesce(F.col(f"_c_sum_{out}"), F.lit(0)) + F.coalesce(local, F.lit(0))
    for col, out in next_non_null:
        new_cols[out] = F.coalesce(F.last(col, ignorenulls=True).over(from_here), F.col(f"_c_nn_{out}"))
    for col, out in last_non_null:
        new_cols[out] = F.coalesce(F.last(col, ignorenulls=True).over(upto), F.col(f"_c_ln_{out}"))
    for col, out in previous:
        new_cols[out] = F.when(rn == 1, F.col(f"_c_pv_{out}")).otherwise(F.lag(col, 1).over(lw))
    for col, out in running_max:
        new_cols[out] = F.greatest(F.max(col).over(upto), F.col(f"_c_mx_{out}"))
    for out in row_numbers:
        new_cols[out] = F.col("_c_n") + rn
    out_df = out_df.withColumns(new_cols)
    out_df = out_df.drop(*[c for c in out_df.columns if c.startswith("_c_")])
    if not keep:
        return out_df
    # The result is written to the shared checkpoint folder: scans feed
    # several consumers (both sides of a sweep, joins back to their keys) and
    # are stacked on one another, so this keeps every later plan short, runs
    # the windows once, and a lost executor never replays the scans before it.
    # It is kept while being written, so the write does not recompute it.
    checkpoint_dir(out_df.sparkSession)
    with session_settings(out_df.sparkSession, SMALL_TASKS):
        out_df = out_df.persist(StorageLevel.MEMORY_AND_DISK)
        result = out_df.checkpoint(eager=True)
    out_df.unpersist()
    df.unpersist()
    return result


def with_date_id_buckets(df: DataFrame, date_col: str, id_col: str,
                         width: int = ID_BUCKET_WIDTH) -> DataFrame:
    """Buckets for a (date, id) scan order: the exact date, then a range of ids.

    Adds ``_bnull`` (undated rows last), ``_bday`` and ``_bid``; together they
    never decrease along (date nulls last, id), and a date holding very many
    rows is still split by id range.
    """
    return (df.withColumn("_bnull", F.col(date_col).isNull().cast("int"))
            .withColumn("_bday", F.coalesce(F.unix_date(F.col(date_col)), F.lit(0)))
            .withColumn("_bid", value_bucket(id_col, width)))


DATE_ID_BUCKET = ["_bnull", "_bday", "_bid"]


def date_id_order(date_col: str, *ids: str) -> list[Column]:
    """Scan order by date (undated rows last), then the given id columns."""
    return [F.col(date_col).isNull().cast("int"), F.col(date_col), *[F.col(i) for i in ids]]
