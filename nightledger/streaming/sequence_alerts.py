"""Two-cities and amount-guessing alerts for a transaction stream in event-time order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from nightledger.functions import rules
from nightledger.functions.times import timestamp_ntz_lit
from nightledger.model import TRANSACTION_ORDER
from nightledger.operators.lookups import lookup
from nightledger.operators.sequences import with_neighbours
from nightledger.plans.links import get_current_cities
from nightledger.sources.tables import Tables, open_tables
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Draft, Warehouse
from nightledger.streaming.batches import (
    NO_GRACE,
    advance_watermark,
    publish_batches,
    union_with_recent,
)
from nightledger.streaming.replay import (
    DEFAULT_BATCHES,
    build_transaction_feed,
    replay_feeds,
)

TWO_CITIES_ALERTS_TABLE = "two_cities_alerts"
GUESSING_ALERTS_TABLE = "amount_guessing_alerts"


def two_cities_writer(
    transactions_df: DataFrame,
    tables: Tables,
    warehouse: Warehouse,
    grace_period: timedelta = NO_GRACE,
) -> DataStreamWriter:
    """Append an alert when a card's consecutive transactions change city within the rule's window.

    Transactions with an unknown city are skipped. Cities are read from ``tables`` once at startup.
    """
    cities_df = materialize(get_current_cities(tables).dropna(), "cities")
    lead_specs = {
        "next_trans_id": ("trans_id", 1),
        "next_dt": ("trans_date", 1),
        "next_city": ("city", 1),
    }

    def append_alerts(draft: Draft, batch_df: DataFrame) -> None:
        increment = advance_watermark(
            draft, TWO_CITIES_ALERTS_TABLE, batch_df, grace_period
        )
        recent_df = union_with_recent(
            draft, TWO_CITIES_ALERTS_TABLE, increment, rules.CITY_CHANGE_WINDOW
        )
        with_city_df = materialize(
            lookup(recent_df, cities_df, "terminal", "inner"), "located"
        )
        pairs_df = with_neighbours(
            with_city_df, ["card_num"], TRANSACTION_ORDER, lead_specs, distinct=True
        ).withColumnRenamed("trans_date", "event_dt")
        time_gap = F.col("next_dt") - F.col("event_dt")
        alerts_df = pairs_df.filter(
            rules.is_rapid_city_change(F.col("city"), F.col("next_city"), time_gap)
            & (F.col("next_dt") > timestamp_ntz_lit(increment.since))
        ).select("card_num", "trans_id", "event_dt", "city", *lead_specs)
        draft.append(TWO_CITIES_ALERTS_TABLE, alerts_df)

    with_card_df = transactions_df.filter(F.isnotnull("card_num"))
    return publish_batches(
        with_card_df, warehouse, TWO_CITIES_ALERTS_TABLE, append_alerts
    )


def amount_guessing_writer(
    transactions_df: DataFrame, warehouse: Warehouse, grace_period: timedelta = NO_GRACE
) -> DataStreamWriter:
    """Append an alert for each successful transaction that completes an amount-guessing pattern."""

    def append_alerts(draft: Draft, batch_df: DataFrame) -> None:
        increment = advance_watermark(
            draft, GUESSING_ALERTS_TABLE, batch_df, grace_period
        )
        recent_df = union_with_recent(
            draft, GUESSING_ALERTS_TABLE, increment, rules.AMOUNT_GUESSING_WINDOW
        )
        lag_specs = rules.previous_attempt_specs()
        alerts_df = (
            with_neighbours(
                recent_df, ["card_num"], TRANSACTION_ORDER, lag_specs, distinct=True
            )
            .filter(
                rules.is_amount_guessing()
                & (F.col("trans_date") > timestamp_ntz_lit(increment.since))
            )
            .select(
                "trans_id",
                F.col("trans_date").alias("event_dt"),
                "card_num",
                "amt",
                F.col("first.trans_id").alias("first_trans_id"),
                F.col("first.trans_date").alias("first_dt"),
                F.col("first.amt").alias("first_amt"),
            )
        )
        draft.append(GUESSING_ALERTS_TABLE, alerts_df)

    with_card_df = transactions_df.filter(F.isnotnull("card_num"))
    return publish_batches(
        with_card_df, warehouse, GUESSING_ALERTS_TABLE, append_alerts
    )


def stream_two_cities_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay stored transactions through the two-cities rule and return the alerts."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    feed = build_transaction_feed(
        tables["fct_transactions"], warehouse, TWO_CITIES_ALERTS_TABLE, batches
    )
    replay_feeds([feed], two_cities_writer(feed.stream, tables, warehouse))
    return warehouse.snapshot()[TWO_CITIES_ALERTS_TABLE]


def stream_amount_guessing_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay stored transactions through the amount-guessing rule and return the alerts."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    feed = build_transaction_feed(
        tables["fct_transactions"], warehouse, GUESSING_ALERTS_TABLE, batches
    )
    replay_feeds([feed], amount_guessing_writer(feed.stream, warehouse))
    return warehouse.snapshot()[GUESSING_ALERTS_TABLE]
