"""Point-in-interval join: match each event to the interval of its key that contains it.

A plain join on the key followed by a range filter pairs every event of a key with
every interval of that key, so a hot key multiplies out. Here both sides also carry
a time bucket (a month by default): each interval is repeated once per bucket it
overlaps, each event goes to its own bucket, and the join on ``(key, bucket)``
only meets the intervals that overlap that bucket before the exact range test.
Hot keys are split across buckets, and adaptive execution can split a skewed
``(key, bucket)`` further on the event side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bucket(c: Column, unit: str) -> Column:
    return F.trunc(c, unit)


def interval_join(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    point: str,
    start: str,
    end: str,
    horizon: Column | str | None = None,
    unit: str = "month",
) -> DataFrame:
    """Left join: every event with the columns of the interval ``[start, end)`` holding ``point``.

    ``end`` may be NULL (open interval); open intervals are repeated up to the
    bucket of ``horizon`` (default: the latest event), so the repetition is
    bounded by the calendar, not by the data volume. Interval columns other
    than ``key`` must not clash with event columns.
    """
    if horizon is None:
        horizon = F.lit(events.agg(F.max(F.to_date(F.col(point)))).first()[0])
    elif isinstance(horizon, str):
        horizon = F.lit(horizon).cast("date")
    last_day = F.coalesce(F.date_sub(F.col(end), 1), F.greatest(horizon, F.col(start)))
    spread = intervals.select(
        "*",
        F.explode(F.sequence(_bucket(F.col(start), unit), _bucket(last_day, unit),
                             F.expr(f"interval 1 {unit}"))).alias("_bucket"),
    ).alias("_i")
    ev = events.select("*", _bucket(F.to_date(F.col(point)), unit).alias("_bucket")).alias("_e")
    day = F.to_date(F.col(f"_e.{point}"))
    cond = (
        (F.col(f"_e.{key}") == F.col(f"_i.{key}")) & (F.col("_e._bucket") == F.col("_i._bucket"))
        & (F.col(f"_i.{start}") <= day) & (F.col(f"_i.{end}").isNull() | (day < F.col(f"_i.{end}")))
    )
    joined = ev.join(spread, cond, "left")
    keep = [F.col(f"_e.{c}") for c in events.columns] + [F.col(f"_i.{c}") for c in intervals.columns if c != key]
    return joined.select(*keep)
