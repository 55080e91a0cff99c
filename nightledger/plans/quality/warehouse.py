"""Audit the warehouse tables for data quality issues that distort the fraud report."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.measures import sum_successful_amounts
from nightledger.functions.times import DAY, interval_lit, timestamp_ntz_lit
from nightledger.functions.values import entity_columns
from nightledger.model import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    ENTITIES,
    TERMINALS,
    VALIDITY_COLUMNS,
    Entity,
)
from nightledger.operators.lookups import lookup
from nightledger.operators.rows import union_all
from nightledger.operators.sequences import with_neighbours
from nightledger.operators.versions import (
    is_open,
    is_tombstone,
    lookup_as_of,
    build_timeline,
)
from nightledger.plans.links import get_card_history, get_card_transactions
from nightledger.sources.tables import open_tables


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find history keys with multiple open rows, duplicates, inverted intervals, overlaps or gaps.

    The one day that the nightly load leaves between consecutive versions does not count as a gap.
    """
    tables = open_tables(spark, data_dir)
    versions = union_all(
        tables[entity.history].select(
            *entity_columns(entity),
            *VALIDITY_COLUMNS,
            F.array(*(F.col(name).cast("string") for name in entity.attributes)).alias(
                "state"
            ),
        )
        for entity in ENTITIES
    )
    order_by = ["effective_from", "deleted_flg", "effective_to", "state"]
    row = F.struct(*order_by)
    start, end, next_start = map(
        F.col, ("effective_from", "effective_to", "next.effective_from")
    )
    checks = {
        "repeated_rows": row == F.col("next"),
        "inverted_rows": ~is_tombstone() & (end < start),
        "overlapping_rows": end >= next_start,
        "gap_rows": ~is_tombstone() & (next_start - end > interval_lit(DAY)),
    }
    return (
        with_neighbours(
            versions, ["entity", "entity_key"], order_by, {"next": (row, 1)}
        )
        .groupBy("entity", "entity_key")
        .agg(
            F.count("*").alias("history_rows"),
            F.count_if(is_open()).alias("open_rows"),
            *(F.count_if(condition).alias(name) for name, condition in checks.items()),
        )
        .filter((F.col("open_rows") > 1) | (F.greatest(*checks) > 0))
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no history row, which leave report rows without a client or city."""
    tables = open_tables(spark, data_dir)
    transactions = tables["fct_transactions"]
    cards = get_card_history(tables)
    accounts, clients, terminals = (
        tables[e.history] for e in (ACCOUNTS, CLIENTS, TERMINALS)
    )
    relationships = {
        "transaction_card": (transactions, "card_num", "trans_date", cards, "card"),
        "transaction_terminal": (
            transactions,
            "terminal",
            "trans_date",
            terminals,
            TERMINALS.key,
        ),
        "card_account": (
            cards,
            "account_num",
            "effective_from",
            accounts,
            ACCOUNTS.key,
        ),
        "account_client": (accounts, "client", "effective_from", clients, CLIENTS.key),
    }
    return union_all(
        child.select(foreign_key, time_column)
        .toDF("missing_key", "seen")
        .filter(F.isnotnull("missing_key"))
        .groupBy("missing_key")
        .agg(
            F.count("*").alias("referring_rows"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
        )
        .join(
            parent.select(parent_key).toDF("missing_key").distinct(),
            "missing_key",
            "left_anti",
        )
        .select(F.lit(name).alias("link_name"), "*")
        for name, (
            child,
            foreign_key,
            time_column,
            parent,
            parent_key,
        ) in relationships.items()
    )


def uses_outside_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards and terminals that were used before their first version or after their deletion.

    The nightly report cannot detect these because its joins ignore version dates and flags.
    """
    tables = open_tables(spark, data_dir)
    finding = F.when(
        F.col("since") == timestamp_ntz_lit(datetime.min), "not_yet_known"
    ).otherwise("deleted")

    def audit_entity(
        entity: Entity, history: DataFrame, key: str, foreign_key: str
    ) -> DataFrame:
        flagged_history = history.withColumn("in_force", F.lit(True))
        periods = build_timeline(flagged_history, entity, ["in_force"], key)
        inactive_periods = periods.filter(F.isnull("in_force")).select(
            F.col(key).alias(foreign_key), "since", "until", finding.alias("finding")
        )
        return (
            lookup_as_of(
                tables["fct_transactions"], inactive_periods, foreign_key, "trans_date"
            )
            .filter(F.isnotnull("finding"))
            .distinct()
            .groupBy(
                F.lit(entity.name).alias("entity"),
                F.col(foreign_key).alias("entity_key"),
                "finding",
            )
            .agg(
                F.count("*").alias("transactions"),
                F.min("trans_date").alias("first_dt"),
                F.max("trans_date").alias("last_dt"),
                sum_successful_amounts().alias("success_amt"),
            )
        )

    card_findings = audit_entity(CARDS, get_card_history(tables), "card", "card_num")
    terminal_findings = audit_entity(
        TERMINALS, tables[TERMINALS.history], TERMINALS.key, "terminal"
    )
    return card_findings.unionByName(terminal_findings)


def report_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards where history versions or duplicate blacklist entries fan out the report's joins.

    Counts are aggregated per key at each join level, so the fanned-out rows are never materialized.
    """
    tables = open_tables(spark, data_dir)

    def one_if_null(count_column: str) -> Column:
        return F.coalesce(count_column, F.lit(1))

    fanout = (
        tables["fct_blacklist"]
        .groupBy("passport_num")
        .agg(F.count("*").alias("copies"))
    )
    for history, join_key, group_key in (
        (tables[CLIENTS.history], "passport_num", F.col(CLIENTS.key).alias("client")),
        (tables[ACCOUNTS.history], "client", F.col(ACCOUNTS.key)),
        (get_card_history(tables), "account_num", F.col("card").alias("card_num")),
    ):
        total = F.sum(one_if_null("copies")).alias("copies")
        fanout = lookup(history, fanout, join_key).groupBy(group_key).agg(total)

    terminal_counts = (
        tables[TERMINALS.history]
        .groupBy(F.col(TERMINALS.key).alias("terminal"))
        .count()
    )
    return (
        lookup(get_card_transactions(tables), terminal_counts, "terminal")
        .groupBy("card_num")
        .agg(
            F.count("*").alias("transactions"),
            F.sum(one_if_null("count")).alias("located_rows"),
            F.max(one_if_null("count")).alias("most_versions"),
        )
        .join(fanout, "card_num", "left")
        .select(
            "card_num",
            "transactions",
            (F.col("located_rows") * one_if_null("copies")).alias("joined_rows"),
            (F.col("most_versions") * one_if_null("copies")).alias("max_copies"),
        )
        .filter("joined_rows > transactions")
    )
