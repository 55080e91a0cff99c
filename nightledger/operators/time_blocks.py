"""Time-based partitioning for computations with a bounded lookback and lookahead."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.times import bucket_number, interval_lit
from nightledger.functions.values import null_as_false


def explode_time_blocks(
    df: DataFrame, time_col: str, width: timedelta, behind: timedelta, ahead: timedelta
) -> DataFrame:
    """Assign each row to its own time block (``home``) and copy it to each overlapping ``block``.

    A block extends ``behind`` before its start and ``ahead`` after its end, so a window partitioned
    by block has a complete frame for the rows where ``home`` equals ``block``.
    """
    event_time = F.col(time_col)
    first_block = bucket_number(event_time - interval_lit(ahead), width)
    last_block = bucket_number(event_time + interval_lit(behind), width)
    return df.select(
        "*",
        bucket_number(event_time, width).alias("home"),
        F.explode(F.sequence(first_block, last_block)).alias("block"),
    )


def session_start(key: str, gap: timedelta, gap_joins: bool = False) -> Column:
    """Return the start of the session containing each activity interval ``[first_dt, last_dt]``.

    Inactivity longer than ``gap`` ends a session, as does exactly ``gap`` unless ``gap_joins`` is
    set. Group events by key and ``bucket_number(time, gap)`` first. A bucket cannot span two
    sessions, and the rows per key are then bounded by the time range rather than the event volume.
    """
    window = Window.partitionBy(key).orderBy("first_dt")
    idle_time = F.col("first_dt") - F.lag("last_dt").over(window)
    is_same_session = (
        idle_time <= interval_lit(gap) if gap_joins else idle_time < interval_lit(gap)
    )
    return F.max(F.when(~null_as_false(is_same_session), F.col("first_dt"))).over(
        window
    )
