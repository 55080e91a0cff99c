"""Current-state and point-in-time queries over an SCD Type 2 history.

Stored intervals have gaps, overlaps and duplicates, so ``effective_to`` only indicates whether a
row is open. ``effective_from`` and the entity's version order determine the version in effect.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.times import (
    format_timestamp,
    bucket_number,
    timestamp_ntz_lit,
)
from nightledger.functions.values import is_distinct_from
from nightledger.model import OPEN_END, Entity
from nightledger.operators.lookups import lookup
from nightledger.operators.rows import last_per_key
from nightledger.operators.sequences import (
    NeighbourSpecs,
    SequencedRows,
    with_neighbours,
)
from nightledger.storage.scratch import materialize

# A key's periods that start in the same time bucket of this width are joined as one row (a page).
_PAGE_WIDTH = timedelta(days=32)


def is_open() -> Column:
    return F.col("effective_to") == timestamp_ntz_lit(OPEN_END)


def is_tombstone() -> Column:
    return F.col("deleted_flg") != 0


def is_live() -> Column:
    return is_open() & ~is_tombstone()


def with_end_as_string(history: DataFrame) -> DataFrame:
    """Format ``effective_to`` as a string for job output, so that any client can fetch it."""
    return history.withColumn("effective_to", format_timestamp(F.col("effective_to")))


def current_versions(
    history: DataFrame, entity: Entity, key: str | None = None
) -> DataFrame:
    """Return the latest live row per key. ``key`` overrides the entity's key column."""
    key = key or entity.key
    latest_versions = last_per_key(
        history.filter(is_live()), [key], entity.version_order
    )
    return latest_versions.select(key, *entity.attributes)


def with_adjacent_versions(
    history: DataFrame,
    entity: Entity,
    neighbours: NeighbourSpecs,
    key: str | None = None,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add lead/lag columns in version order; see ``with_neighbours``."""
    return with_neighbours(
        history, [key or entity.key], entity.version_order, neighbours, outline
    )


def build_timeline(
    history: DataFrame,
    entity: Entity,
    value_cols: Sequence[str],
    key: str | None = None,
) -> DataFrame:
    """Build non-overlapping periods ``[since, until)`` that cover all time for each key.

    Before a key's first version and after a tombstone, all ``value_cols`` are null.
    """
    key = key or entity.key
    adjacent_starts = {
        "previous_start": ("effective_from", -1),
        "next_start": ("effective_from", 1),
    }
    versions = with_adjacent_versions(history, entity, adjacent_starts, key)
    start = F.col("effective_from")
    exists = F.col("exists")
    exists_flags = F.when(F.isnull("previous_start"), F.lit([False, True])).otherwise(
        F.lit([True])
    )
    end = F.coalesce("next_start", timestamp_ntz_lit(datetime.max))
    return (
        versions.withColumn("exists", F.explode(exists_flags))
        .select(
            key,
            F.when(exists, start)
            .otherwise(timestamp_ntz_lit(datetime.min))
            .alias("since"),
            F.when(exists, end).otherwise(start).alias("until"),
            *(
                F.when(exists & ~is_tombstone(), F.col(name)).alias(name)
                for name in value_cols
            ),
        )
        .filter("since < until")
    )


def in_period(time_col: str) -> Column:
    return (F.col("since") <= F.col(time_col)) & (F.col(time_col) < F.col("until"))


def lookup_as_of(
    rows: DataFrame | SequencedRows, periods: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Join each row to its key's values as of ``time_col``, without dropping or duplicating rows.

    Periods are joined in sorted pages of about a month, and the matching page is binary searched.
    Join comparisons per row are therefore bounded by the time range, however many versions a key
    has. ``SequencedRows`` already partitioned by the key are joined without being reshuffled.
    """
    value_cols = [
        name for name in periods.columns if name not in (key, "since", "until")
    ]
    pages = periods.groupBy(
        key, bucket_number(F.col("since"), _PAGE_WIDTH).alias("_page")
    ).agg(
        F.min("since").alias("since"),
        F.max("until").alias("until"),
        F.sort_array(F.collect_list(F.struct("since", "until", *value_cols))).alias(
            "_periods"
        ),
    )
    if isinstance(rows, SequencedRows):
        joined_df = rows.lookup(pages, in_period(time_col))
    else:
        # A hash join built on the pages streams the rows. Sorting would buffer all rows of a hot key.
        joined_df = lookup(
            rows, pages.hint("shuffle_hash"), key, condition=in_period(time_col)
        )

    def binary_search_step(index: Column, bit: Column) -> Column:
        candidate = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.get("_periods", candidate)["since"] <= F.col(time_col), candidate
        ).otherwise(index)

    bits = F.sequence(F.log2(F.size("_periods")).cast("int"), F.lit(0))
    period_index = F.when(
        F.size("_periods") > 1, F.aggregate(bits, F.lit(0), binary_search_step)
    ).otherwise(0)
    period = F.get("_periods", "_place")
    is_in_effect = F.col(time_col) < period["until"]
    return (
        joined_df.withColumn("_place", period_index)
        .withColumns({name: F.when(is_in_effect, period[name]) for name in value_cols})
        .drop("_page", "since", "until", "_periods", "_place")
    )


def join_timelines(periods: DataFrame, other_periods: DataFrame, key: str) -> DataFrame:
    """Left-join two timelines on ``key`` and period overlap, splitting where either changes."""
    other_periods = other_periods.withColumnsRenamed(
        {"since": "_since", "until": "_until"}
    )
    return (
        lookup(
            periods,
            other_periods,
            key,
            condition=F.expr("_since < until AND since < _until"),
        )
        .withColumns(
            {
                "since": F.greatest("since", "_since"),
                "until": F.least("until", "_until"),
            }
        )
        .drop("_since", "_until")
    )


def drop_consecutive_duplicates(
    df: DataFrame,
    key: str,
    start_col: str,
    value_cols: Sequence[str],
    outline: DataFrame | None = None,
) -> DataFrame:
    """Drop rows that repeat the previous row's values; set ``until`` to the next remaining start.

    Rows must be unique by ``key`` and ``start_col``. Each key's last row ends at ``OPEN_END``.
    """
    state = F.struct(*value_cols)
    lagged_df = with_neighbours(
        df, [key], [start_col], {"_before": (state, -1)}, outline
    )
    changes = lagged_df.filter(is_distinct_from(state, F.col("_before"))).drop(
        "_before"
    )
    periods = with_neighbours(
        materialize(changes, "changes"), [key], [start_col], {"until": (start_col, 1)}
    )
    return periods.withColumn("until", F.coalesce("until", timestamp_ntz_lit(OPEN_END)))
