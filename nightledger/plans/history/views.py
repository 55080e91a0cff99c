"""Views over the history tables: card holders, ownership periods, changes and daily counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.functions.times import format_timestamp, day_of
from nightledger.functions.values import is_distinct_from, entity_columns, full_name
from nightledger.model import CLIENTS, ENTITIES
from nightledger.operators.rows import last_per_key, union_all
from nightledger.operators.sequences import with_neighbours
from nightledger.operators.versions import is_tombstone, drop_consecutive_duplicates
from nightledger.plans import links
from nightledger.sources.tables import open_tables
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import publish_table


def current_card_holders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish every active card with its account, its holder and the holder's blacklist status."""
    tables = open_tables(spark, data_dir)
    holders = links.with_blacklist_date(
        links.get_current_holders(tables), tables["fct_blacklist"]
    ).select(
        "card_num",
        "account_num",
        "valid_to",
        "client_id",
        full_name().alias("fio"),
        "passport_num",
        "phone",
        F.isnotnull("listed_since").alias("blacklisted"),
    )
    return publish_table(holders, "card_holders", warehouse_dir)


def card_ownership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximal contiguous periods in which each card had the same account and client."""
    state_cols = ["issued", "account_num", "client"]
    tables = open_tables(spark, data_dir)
    periods = links.build_account_timeline(tables)
    periods = materialize(periods.select("card_num", "since", *state_cols), "periods")
    return (
        drop_consecutive_duplicates(periods, "card_num", "since", state_cols)
        .filter("issued")
        .select(
            "card_num",
            F.col("since").alias("valid_from"),
            format_timestamp(F.col("until")).alias("valid_until"),
            "account_num",
            F.col("client").alias("client_id"),
        )
    )


def get_client_revisions(history: DataFrame) -> DataFrame:
    """Return each client version after the first, with the previous attributes in ``before``.

    Tombstones are ignored. If versions share an ``effective_from``, only the last is used.
    """
    versions = history.filter(~is_tombstone())
    revisions = with_neighbours(
        last_per_key(versions, [CLIENTS.key, "effective_from"], CLIENTS.version_order),
        [CLIENTS.key],
        ["effective_from"],
        {"before": (F.struct(*CLIENTS.attributes), -1)},
        outline=versions,
    )
    return revisions.filter(F.isnotnull("before")).withColumnRenamed(
        "effective_from", "changed_at"
    )


def attribute_changed(attribute: str) -> Column:
    """Return a null-safe condition that is true when a revision changed this attribute."""
    return is_distinct_from(F.col(attribute), F.col(f"before.{attribute}"))


def client_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the client history into an audit trail of each attribute's old and new values."""
    revisions = get_client_revisions(open_tables(spark, data_dir)[CLIENTS.history])
    dtypes = dict(revisions.dtypes)

    def build_change_entry(attribute: str) -> Column:
        old = F.col(f"before.{attribute}")
        new = F.col(attribute)
        if dtypes[attribute] != "string":
            old = format_timestamp(old)
            new = format_timestamp(new)
        entry = F.struct(
            F.lit(attribute).alias("attribute"),
            old.alias("old_value"),
            new.alias("new_value"),
        )
        return F.when(attribute_changed(attribute), entry)

    changes = F.array_compact(F.array(*map(build_change_entry, CLIENTS.attributes)))
    return revisions.select(CLIENTS.key, "changed_at", F.inline(changes))


def portfolio_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards, accounts, clients and terminals active at the end of every day.

    The count is a running sum of activations minus deactivations, which avoids exploding each key
    into one row per day. Every window partition holds at most one row per calendar day.
    """
    tables = open_tables(spark, data_dir)
    versions = union_all(
        tables[entity.history]
        .distinct()
        .select(*entity_columns(entity), "effective_from", "deleted_flg")
        for entity in ENTITIES
    )
    active_at_day_end = F.max_by(
        ~is_tombstone(), F.struct("effective_from", "deleted_flg")
    )
    key_window = Window.partitionBy("entity", "entity_key").orderBy("day")
    daily_changes = (
        versions.groupBy("entity", "entity_key", day_of("effective_from").alias("day"))
        .agg(
            active_at_day_end.cast("int").alias("active"),
            F.count("*").alias("new_rows"),
        )
        .withColumn(
            "change", F.col("active") - F.lag("active", default=0).over(key_window)
        )
        .groupBy("entity", "day")
        .agg(
            F.count_if(F.col("change") > 0).alias("gained"),
            F.count_if(F.col("change") < 0).alias("lost"),
            F.sum("new_rows").alias("new_rows"),
        )
    )
    entity_window = Window.partitionBy("entity").orderBy("day")
    is_change_day = F.col("as_of_date") == F.col("day")
    change_cols = ("gained", "lost", "new_rows")
    return (
        daily_changes.withColumns(
            {
                "active_keys": F.sum(F.col("gained") - F.col("lost")).over(
                    entity_window
                ),
                "quiet_until": F.coalesce(
                    F.date_sub(F.lead("day").over(entity_window), 1), "day"
                ),
            }
        )
        .withColumn("as_of_date", F.explode(F.sequence("day", "quiet_until")))
        .select(
            "entity",
            "as_of_date",
            "active_keys",
            *(
                F.when(is_change_day, F.col(name)).otherwise(0).alias(name)
                for name in change_cols
            ),
        )
    )
