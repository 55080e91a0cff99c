"""Streaming checks of transactions against passports, contracts and the blacklist."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from nightledger.functions import rules
from nightledger.functions.times import DAY, day_of, interval_lit, timestamp_ntz_lit
from nightledger.operators.lookups import lookup
from nightledger.operators.rows import union_all
from nightledger.plans import links
from nightledger.sources.tables import Tables, open_tables
from nightledger.sources.transaction_files import filter_well_formed
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Draft, Warehouse
from nightledger.streaming.batches import (
    NO_GRACE,
    advance_watermark,
    publish_batches,
    union_with_stored,
)
from nightledger.streaming.replay import (
    DEFAULT_BATCHES,
    compute_batch_start_dates,
    build_ordered_feed,
    build_delivery_feed,
    replay_feeds,
)

DOCUMENT_ALERTS_TABLE = "document_alerts"
MATCHES_TABLE = "blacklist_matches"
RECENT_TRANSACTIONS_TABLE = "lookback_uses"
RECENT_ENTRIES_TABLE = "lookback_entries"


def document_alerts_writer(
    lines_df: DataFrame, tables: Tables, warehouse: Warehouse
) -> DataStreamWriter:
    """Append an alert for each line whose cardholder's passport or contract was invalid at the time.

    Cardholders are read from ``tables`` once at startup; restart the job to pick up later changes.
    """
    holders_df = links.with_blacklist_date(
        links.get_current_holders(tables), tables["fct_blacklist"]
    )
    holders_df = materialize(holders_df, "holders")
    rule_no = rules.first_matching_rule(rules.document_rules_at_transaction_time())
    alerts_df = lookup(
        filter_well_formed(lines_df), holders_df, "card_num", "inner"
    ).select(
        "file_name",
        "line_no",
        "trans_id",
        F.col("trans_date").alias("event_dt"),
        "card_num",
        rule_no.alias("rule_no"),
        F.col("passport_num").alias("passport"),
        "phone",
    )

    def append_alerts(draft: Draft, batch_df: DataFrame) -> None:
        draft.append(DOCUMENT_ALERTS_TABLE, batch_df)

    return publish_batches(
        alerts_df.filter(F.isnotnull("rule_no")),
        warehouse,
        DOCUMENT_ALERTS_TABLE,
        append_alerts,
    )


def lookback_writer(
    transactions_df: DataFrame,
    blacklist_df: DataFrame,
    tables: Tables,
    warehouse: Warehouse,
    lookback: timedelta = timedelta(days=7),
    lookahead: timedelta = timedelta(days=30),
    grace_period: timedelta = NO_GRACE,
) -> DataStreamWriter:
    """Append transactions from ``lookback`` before to ``lookahead`` after a passport's blacklisting.

    Both streams must arrive in event-time order, but either may be ahead. Rows are retained in
    state only while they can still match future rows from the other stream.

    The blacklist is small, so its entries are joined to cards instead of looking up a passport for
    every transaction. Cardholders are read from ``tables`` once at startup.
    """
    holders_df = links.get_current_holders(tables).select(
        "card_num", "client_id", "passport_num"
    )
    holders_df = materialize(holders_df.dropna(), "holders")
    txn_time = F.col("trans_date")
    entry_time = F.col("entry_dt")
    in_window = (txn_time >= entry_time - interval_lit(lookback)) & (
        txn_time < entry_time + interval_lit(lookahead)
    )

    def find_matches(txns_df: DataFrame, entries_df: DataFrame) -> DataFrame:
        columns = (
            "trans_id",
            "trans_date",
            "card_num",
            "client_id",
            "passport_num",
            "entry_dt",
        )
        cards_df = materialize(
            lookup(holders_df, entries_df, "passport_num", "inner"), "cards"
        )
        # Duplicates share a timestamp and thus a micro-batch, so deduplicating the matches is enough.
        matched_df = lookup(
            txns_df, cards_df, "card_num", "inner", in_window
        ).distinct()
        return matched_df.select(
            *columns, (txn_time < entry_time).alias("before_listing")
        )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_txns_df = batch_df.filter(txn_time.isNotNull()).select(
            *transactions_df.columns
        )
        batch_entries_df = batch_df.filter(entry_time.isNotNull()).select(
            *blacklist_df.columns
        )
        txn_increment = advance_watermark(
            draft, RECENT_TRANSACTIONS_TABLE, batch_txns_df, grace_period
        )
        entry_increment = advance_watermark(
            draft, RECENT_ENTRIES_TABLE, batch_entries_df, grace_period, "entry_dt"
        )

        new_entries_df = entry_increment.rows.distinct()
        all_entries_df = union_with_stored(draft, RECENT_ENTRIES_TABLE, new_entries_df)
        match_dfs = [find_matches(txn_increment.rows, all_entries_df)]
        if RECENT_TRANSACTIONS_TABLE in draft:
            # Stored transactions may include cardholder columns; read them without those columns.
            draft.share(
                RECENT_TRANSACTIONS_TABLE,
                txn_increment.rows.schema,
                RECENT_TRANSACTIONS_TABLE,
            )
            match_dfs.append(
                find_matches(draft[RECENT_TRANSACTIONS_TABLE], new_entries_df)
            )
        draft.append(MATCHES_TABLE, union_all(match_dfs))

        retain_txn = txn_time + interval_lit(lookback) > timestamp_ntz_lit(
            entry_increment.until
        )
        draft.append(
            RECENT_TRANSACTIONS_TABLE,
            txn_increment.rows.filter(retain_txn),
            day_of("trans_date"),
        )
        draft.detach_days(
            RECENT_TRANSACTIONS_TABLE,
            lambda day: entry_increment.until.date() - day > lookback + DAY,
        )
        retain_entry = entry_time + interval_lit(lookahead) > timestamp_ntz_lit(
            txn_increment.until
        )
        draft.replace(RECENT_ENTRIES_TABLE, all_entries_df.filter(retain_entry))

    combined_df = transactions_df.unionByName(blacklist_df, allowMissingColumns=True)
    return publish_batches(combined_df, warehouse, MATCHES_TABLE, process_batch)


def stream_document_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay transaction file lines through the passport and contract rules and return the alerts."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    feed = build_delivery_feed(
        tables["transaction_lines"], warehouse, DOCUMENT_ALERTS_TABLE
    )
    replay_feeds([feed], document_alerts_writer(feed.stream, tables, warehouse))
    return warehouse.snapshot()[DOCUMENT_ALERTS_TABLE]


def stream_blacklist_lookback(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay stored transactions and blacklist entries together and return their matches."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    start_dates = compute_batch_start_dates(tables["fct_transactions"], batches)
    txn_feed = build_ordered_feed(
        tables["fct_transactions"],
        "trans_date",
        start_dates,
        warehouse,
        RECENT_TRANSACTIONS_TABLE,
    )
    blacklist_feed = build_ordered_feed(
        tables["fct_blacklist"],
        "entry_dt",
        start_dates,
        warehouse,
        RECENT_ENTRIES_TABLE,
    )
    replay_feeds(
        [txn_feed, blacklist_feed],
        lookback_writer(txn_feed.stream, blacklist_feed.stream, tables, warehouse),
    )
    return warehouse.snapshot()[MATCHES_TABLE]
