"""SCD Type 2 updates. Each operation takes the stored history and returns the full updated history.

By warehouse convention, a version ends one full day before its successor starts.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.times import DAY, interval_lit, timestamp_ntz_lit
from nightledger.functions.values import is_distinct_from
from nightledger.model import OPEN_END, Entity
from nightledger.operators.lookups import semi_join, anti_join, lookup
from nightledger.operators.rows import union_all
from nightledger.operators.versions import current_versions, is_live, is_open
from nightledger.storage.scratch import materialize


def open_validity_columns(
    start: Column, deleted: bool = False
) -> tuple[Column, Column, Column]:
    """Return the three validity columns for an open version effective from ``start``."""
    return (
        start.alias("effective_from"),
        timestamp_ntz_lit(OPEN_END).alias("effective_to"),
        F.lit(int(deleted)).alias("deleted_flg"),
    )


def to_open_versions(
    df: DataFrame, entity: Entity, start: Column, deleted: bool = False
) -> DataFrame:
    """Convert rows with the entity's key and attributes to open versions effective from ``start``."""
    return df.select(
        entity.key, *entity.attributes, *open_validity_columns(start, deleted)
    )


def close_superseded_versions(
    history: DataFrame, changes: DataFrame, entity: Entity
) -> DataFrame:
    """Close open versions that start strictly before ``change_ts``. Expects one change per key."""
    joined_df = lookup(history, changes.select(entity.key, "change_ts"), entity.key)
    return _close_at_change_ts(joined_df).select(*entity.columns)


def apply_changes(
    history: DataFrame,
    changes: DataFrame,
    deleted_keys: DataFrame,
    entity: Entity,
    run_time: datetime,
) -> DataFrame:
    """Add a version at each ``change_ts``, then soft-delete ``deleted_keys`` as in ``mark_deleted``.

    A change creates a version even if no value differs. The history is joined once, to changes and
    deletes together. If there are neither, ``history`` itself is returned.
    """
    events = changes.join(
        deleted_keys.withColumn("marked", F.lit(True)), entity.key, "full"
    )
    # Materialize first so that Spark can broadcast a small event set and not shuffle the history.
    events = materialize(events, "events")
    if events.isEmpty():
        return history
    existing_versions = lookup(
        history, events.select(entity.key, "change_ts", "marked"), entity.key
    )
    new_versions = events.filter(F.isnotnull("change_ts")).select(
        entity.key,
        *entity.attributes,
        *open_validity_columns(F.col("change_ts")),
        "marked"
    )
    all_versions = (
        _close_at_change_ts(existing_versions)
        .drop("change_ts")
        .unionByName(new_versions)
    )
    return _soft_delete_flagged(all_versions, entity, run_time)


def add_missing_versions(
    history: DataFrame, changes: DataFrame, entity: Entity
) -> DataFrame:
    """Idempotently add a version for each change, skipping those already stored as live rows."""
    existing_versions = semi_join(history.filter(is_live()), changes, entity.key)
    new_versions = to_open_versions(changes, entity, F.col("change_ts")).exceptAll(
        existing_versions
    )
    return close_superseded_versions(history, changes, entity).unionByName(new_versions)


def insert_past_versions(
    history: DataFrame, changes: DataFrame, entity: Entity
) -> DataFrame:
    """Upsert one backdated version per key at ``change_ts``, replacing any with the same start."""
    change_times = changes.select(entity.key, "change_ts")
    later_versions = lookup(
        history, change_times, entity.key, "inner", F.expr("effective_from > change_ts")
    )
    successors = later_versions.groupBy(entity.key).agg(
        F.min("effective_from").alias("next_start")
    )
    new_versions = to_open_versions(changes, entity, F.col("change_ts")).join(
        successors, entity.key, "left"
    )
    effective_to = _effective_to_when(F.isnotnull("next_start"), F.col("next_start"))
    retained_versions = lookup(history, change_times, entity.key).filter(
        "NOT effective_from <=> change_ts"
    )
    dfs = (
        _close_at_change_ts(retained_versions),
        new_versions.withColumn("effective_to", effective_to),
    )
    return union_all(df.select(*entity.columns) for df in dfs)


def add_changed_versions(
    history: DataFrame, source_df: DataFrame, entity: Entity, run_time: datetime
) -> DataFrame:
    """Add a version for each source row that is new or differs from its key's current version."""
    attributes = F.struct(*entity.attributes)
    current_df = current_versions(history, entity).select(
        entity.key, attributes.alias("stored")
    )
    changed_df = source_df.join(current_df, entity.key, "left").filter(
        is_distinct_from(attributes, F.col("stored"))
    )
    return (
        _flag_matching_keys(history, changed_df, entity)
        .withColumn(
            "effective_to",
            _effective_to_when(
                F.col("marked") & is_open(), timestamp_ntz_lit(run_time)
            ),
        )
        .select(*entity.columns)
        .unionByName(to_open_versions(changed_df, entity, timestamp_ntz_lit(run_time)))
    )


def add_new_keys(
    history: DataFrame, source_df: DataFrame, entity: Entity, start: datetime
) -> DataFrame:
    """Insert source rows whose key has never been in the history. Existing keys are unchanged."""
    new_rows = anti_join(source_df, history, entity.key)
    return history.unionByName(
        to_open_versions(new_rows, entity, timestamp_ntz_lit(start))
    )


def find_deleted_keys(
    history: DataFrame, snapshot: DataFrame, entity: Entity
) -> DataFrame:
    """Return the distinct keys that have a live row but are missing from ``snapshot``."""
    live_keys = history.filter(is_live()).select(entity.key).distinct()
    return live_keys.join(
        snapshot.select(entity.key).distinct(), entity.key, "left_anti"
    )


def mark_deleted(
    history: DataFrame, deleted_keys: DataFrame, entity: Entity, run_time: datetime
) -> DataFrame:
    """Copy each live row of a deleted key as a tombstone, then close all rows of that key.

    This also overwrites ``effective_to`` on already closed rows and on the tombstones. Use
    ``mark_deleted_preserving_history`` to leave those unchanged.
    """
    return _soft_delete_flagged(
        _flag_matching_keys(history, deleted_keys, entity), entity, run_time
    )


def _soft_delete_flagged(
    df: DataFrame, entity: Entity, run_time: datetime
) -> DataFrame:
    is_flagged = F.col("marked")
    is_copy = F.col("is_copy")
    copy_flags = F.when(is_flagged & is_live(), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    deleted_at = timestamp_ntz_lit(run_time)
    return (
        df.withColumn("is_copy", F.explode(copy_flags))
        .withColumns(
            {
                "effective_from": F.when(is_copy, deleted_at).otherwise(
                    F.col("effective_from")
                ),
                "effective_to": _effective_to_when(is_flagged, deleted_at),
                "deleted_flg": F.when(is_copy, 1).otherwise(F.col("deleted_flg")),
            }
        )
        .select(*entity.columns)
    )


def mark_deleted_preserving_history(
    history: DataFrame, deleted_keys: DataFrame, entity: Entity, run_time: datetime
) -> DataFrame:
    """Close only the live rows of each deleted key, and add one open tombstone for it."""
    flagged_df = _flag_matching_keys(history, deleted_keys, entity)
    latest_versions = current_versions(flagged_df.filter("marked"), entity)
    return (
        flagged_df.withColumn(
            "effective_to",
            _effective_to_when(
                F.col("marked") & is_live(), timestamp_ntz_lit(run_time)
            ),
        )
        .select(*entity.columns)
        .unionByName(
            to_open_versions(
                latest_versions, entity, timestamp_ntz_lit(run_time), deleted=True
            )
        )
    )


def _close_at_change_ts(df: DataFrame) -> DataFrame:
    is_superseded = is_open() & (F.col("effective_from") < F.col("change_ts"))
    return df.withColumn(
        "effective_to", _effective_to_when(is_superseded, F.col("change_ts"))
    )


def _flag_matching_keys(
    history: DataFrame, unique_keys: DataFrame, entity: Entity
) -> DataFrame:
    return lookup(
        history, unique_keys.select(entity.key, F.lit(True).alias("marked")), entity.key
    )


def _effective_to_when(should_close: Column, replaced_at: Column) -> Column:
    return F.when(should_close, replaced_at - interval_lit(DAY)).otherwise(
        F.col("effective_to")
    )
