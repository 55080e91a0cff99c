"""Repair omissions and inconsistencies that the nightly load leaves in the history tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.model import ACCOUNTS, CARDS, CLIENTS
from nightledger.operators import scd2
from nightledger.operators.lookups import anti_join, lookup
from nightledger.operators.rows import first_per_key, last_per_key, union_all
from nightledger.operators.versions import (
    drop_consecutive_duplicates,
    with_end_as_string,
)
from nightledger.plans.links import get_card_history
from nightledger.sources.operational import ExportedSource
from nightledger.sources.tables import open_tables, open_warehouse
from nightledger.sources.transaction_files import filter_well_formed
from nightledger.storage.calendar import (
    COMPARISON_TIME_ENV_VAR,
    get_env_timestamp,
    get_last_run_time,
)

# The operational system pads card numbers with spaces to this length.
CARD_NUMBER_WIDTH = 20


def accounts_delete_keep_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Soft-delete accounts missing from the source, without rewriting their closed versions."""
    tables = open_tables(spark, data_dir)
    source_keys = ExportedSource(tables).keys(ACCOUNTS)
    run_time = run_time or get_last_run_time(tables)
    with open_warehouse(
        spark, data_dir, warehouse_dir, [ACCOUNTS.history]
    ).update() as draft:
        history = draft[ACCOUNTS.history]
        deleted_keys = scd2.find_deleted_keys(history, source_keys, ACCOUNTS)
        updated_history = scd2.mark_deleted_preserving_history(
            history, deleted_keys, ACCOUNTS, run_time
        )
        return with_end_as_string(draft.replace(ACCOUNTS.history, updated_history))


def clients_history_by_comparison(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Merge the full client snapshot by value to capture changes made without a timestamp update."""
    source = ExportedSource(open_tables(spark, data_dir)).rows(CLIENTS)
    run_time = run_time or get_env_timestamp(COMPARISON_TIME_ENV_VAR)
    with open_warehouse(
        spark, data_dir, warehouse_dir, [CLIENTS.history]
    ).update() as draft:
        merged = scd2.add_changed_versions(
            draft[CLIENTS.history], source, CLIENTS, run_time
        )
        return with_end_as_string(draft.replace(CLIENTS.history, merged))


def clients_history_repair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate consecutive client versions and make their validity intervals contiguous.

    ``effective_to`` becomes exclusive, so a simple range lookup matches exactly one row.
    """
    with open_warehouse(
        spark, data_dir, warehouse_dir, [CLIENTS.history]
    ).update() as draft:
        history = draft[CLIENTS.history]
        version_keys = [CLIENTS.key, "effective_from"]
        versions = last_per_key(history, version_keys, CLIENTS.version_order)
        changes = drop_consecutive_duplicates(
            versions, *version_keys, [*CLIENTS.attributes, "deleted_flg"], history
        )
        repaired = changes.withColumn("effective_to", F.col("until")).select(
            *CLIENTS.columns
        )
        return with_end_as_string(draft.replace(CLIENTS.history, repaired))


def cards_inferred_members(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert and return inferred members for cards that have transactions but no history.

    Each is effective from the card's first transaction. If the card exists in the source, its
    number and account are copied verbatim so that the next load does not treat it as deleted.
    """
    tables = open_tables(spark, data_dir)
    trimmed_card_num = F.rtrim("card_num").alias("card")
    transaction_sources = (
        tables["fct_transactions"],
        filter_well_formed(tables["transaction_lines"]),
    )
    used_cards = (
        union_all(
            df.select(trimmed_card_num, "trans_date") for df in transaction_sources
        )
        .filter(F.col("card") != "")
        .groupBy("card")
        .agg(F.min("trans_date").alias("first_used"))
    )
    source_cards = tables[CARDS.source].select(trimmed_card_num, "account", CARDS.key)
    source_cards = first_per_key(source_cards, ["card"], ["account", CARDS.key])
    padded_card_num = F.rpad(
        "card", F.greatest(F.length("card"), F.lit(CARD_NUMBER_WIDTH)), " "
    )
    with open_warehouse(
        spark, data_dir, warehouse_dir, [CARDS.history]
    ).update() as draft:
        missing_cards = lookup(
            anti_join(used_cards, get_card_history(draft), "card"), source_cards, "card"
        )
        inferred_members = missing_cards.select(
            F.coalesce(CARDS.key, padded_card_num).alias(CARDS.key),
            F.col("account").alias("account_num"),
            *scd2.open_validity_columns(F.col("first_used")),
            F.isnotnull(CARDS.key).alias("in_source"),
        )
        inferred_members = draft.replace("stg_inferred_cards", inferred_members)
        draft.append(CARDS.history, inferred_members.select(*CARDS.columns))
        return with_end_as_string(inferred_members)
