"""Loading what the watermarks skipped, and restating the alerts that depend on it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.times import day_of, timestamp_ntz_lit
from nightledger.model import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    SOURCE_ENTITIES,
    WAREHOUSE_TABLES,
    Entity,
)
from nightledger.operators.lookups import semi_join
from nightledger.operators.rows import union_all
from nightledger.operators.scd2 import insert_past_versions
from nightledger.plans.fraud.incremental import (
    ALERT_COLUMNS,
    ALERTS_TABLE,
    build_alerts,
)
from nightledger.plans.links import get_card_transactions
from nightledger.plans.quality.sources import find_missed_changes
from nightledger.session import run_concurrently
from nightledger.sources.tables import (
    Tables,
    open_tables,
    open_warehouse,
    get_watermark,
)
from nightledger.storage.scratch import materialize, scratch_scope
from nightledger.storage.warehouse import Draft

RESTATEMENTS = "restated_alerts"
_BLACKLIST = "fct_blacklist"


def backdated_changes_restatement(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill changes and blacklist entries at their effective dates and return the alert changes.

    The history, blacklist and alert tables are published atomically. Transactions, terminals and
    watermarks are not modified, and a rerun produces no further alert changes.
    """
    tables = open_tables(spark, data_dir)
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, WAREHOUSE_TABLES)
    previous_snapshot = warehouse.snapshot()
    with scratch_scope(), warehouse.update() as draft:
        steps = {
            entity: partial(_apply_backdated_changes, draft, tables, entity)
            for entity in SOURCE_ENTITIES
        }
        changed_keys = run_concurrently(
            spark,
            steps
            | {_BLACKLIST: partial(_append_late_blacklist_entries, draft, tables)},
        )
        affected_cards = materialize(_find_affected_cards(draft, changed_keys), "cards")
        affected_transactions = materialize(
            semi_join(get_card_transactions(draft), affected_cards, "card_num"),
            "affected",
        )
        new_alerts = draft.replace(
            ALERTS_TABLE,
            build_alerts(get_card_transactions(draft), draft),
            day_of("event_dt"),
        )

        # Alerts for other cards are unchanged, so only re-evaluate affected cards on the old snapshot.
        unaffected_alerts = new_alerts.join(affected_cards, "card_num", "left_anti")
        diff_inputs = {
            "added": new_alerts,
            "withdrawn": unaffected_alerts.unionByName(
                build_alerts(affected_transactions, previous_snapshot)
            ),
        }
        labelled_alerts = union_all(
            df.withColumn("change_kind", F.lit(kind))
            for kind, df in diff_inputs.items()
        )
        alert_changes = (
            labelled_alerts.groupBy(*ALERT_COLUMNS)
            .agg(
                F.min("change_kind").alias("change_kind"),
                F.max("change_kind").alias("other"),
            )
            .filter("change_kind = other")
        )
        return draft.append(RESTATEMENTS, alert_changes.drop("other"))


def _apply_backdated_changes(draft: Draft, tables: Tables, entity: Entity) -> DataFrame:
    """Insert an entity's missed changes into its history table and return their keys."""
    history = draft[entity.history]
    changes = find_missed_changes(tables, history, entity).filter(
        F.isnotnull("change_ts")
    )
    changes = materialize(changes.drop("stored"), "changes")
    draft.replace(entity.history, insert_past_versions(history, changes, entity))
    return changes.select(entity.key)


def _append_late_blacklist_entries(draft: Draft, tables: Tables) -> DataFrame:
    """Append missing blacklist entries dated up to the watermark and return their passport numbers."""
    existing_entries = draft[_BLACKLIST]
    watermark = timestamp_ntz_lit(get_watermark(tables, "blacklist"))
    source_entries = (
        tables["blacklist_sheets"].select(*existing_entries.columns).dropna()
    )
    late_entries = source_entries.filter(F.col("entry_dt") <= watermark).subtract(
        existing_entries
    )
    return draft.append(_BLACKLIST, late_entries).select("passport_num")


def _find_affected_cards(draft: Draft, changed_keys: dict) -> DataFrame:
    """Return the cards linked to a changed key through any card, account or client version."""
    keys = changed_keys[_BLACKLIST]
    for entity, join_key in (
        (CLIENTS, "passport_num"),
        (ACCOUNTS, "client"),
        (CARDS, "account_num"),
    ):
        matched_versions = semi_join(
            draft[entity.history], keys.toDF(join_key), join_key
        )
        keys = matched_versions.select(entity.key).union(changed_keys[entity])
    return keys.select(F.rtrim(CARDS.key).alias("card_num")).distinct()
