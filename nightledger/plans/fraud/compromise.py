"""Trace misused cards back to the terminals where their data may have been stolen."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions import rules
from nightledger.functions.times import HOUR, interval_lit
from nightledger.operators.lookups import anti_join, lookup
from nightledger.operators.rows import scalar
from nightledger.plans.fraud.as_of import sequence_transactions
from nightledger.plans.links import get_card_transactions
from nightledger.sources.tables import open_tables
from nightledger.storage.scratch import materialize


def common_points_of_compromise(
    spark: SparkSession,
    data_dir: str,
    shortest_delay: timedelta = HOUR,
    longest_delay: timedelta = timedelta(days=14),
    min_victims: int = 3,
) -> DataFrame:
    """Find terminals used by several cards before their misuse, and count other exposed cards.

    A card's incident is its first transaction matching the two-cities or amount-guessing rule.
    ``lift`` is a terminal's victim rate divided by the victim rate across all terminals.
    """
    tables = open_tables(spark, data_dir)
    transactions = get_card_transactions(tables)
    trans_date = F.col("trans_date")
    is_city_change = rules.is_rapid_city_change(
        F.col("city"), F.col("next_city"), F.col("next_dt") - trans_date
    )
    flagged = sequence_transactions(transactions, tables).rows.filter(
        is_city_change | rules.is_amount_guessing()
    )
    incidents = flagged.groupBy("card_num").agg(F.min(trans_date).alias("incident"))
    incidents = materialize(incidents, "incidents")

    visits = transactions.select("terminal", "card_num", trans_date).dropna()
    delay = F.col("incident") - trans_date
    suspect_visit_time = F.when(
        delay.between(interval_lit(shortest_delay), interval_lit(longest_delay)),
        trans_date,
    )
    terminal_stats = (
        lookup(visits, incidents, "card_num")
        .groupBy("terminal", "card_num")
        .agg(
            F.min(suspect_visit_time).alias("first_dt"),
            F.max(suspect_visit_time).alias("last_dt"),
        )
        .groupBy("terminal")
        .agg(
            F.count("*").alias("cards"),
            F.count("first_dt").alias("victims"),
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
        )
    )
    terminal_stats = materialize(terminal_stats, "terminals")
    baseline_rate = scalar(
        terminal_stats, F.try_divide(F.sum("victims"), F.sum("cards"))
    )
    suspect_terminals = terminal_stats.filter(F.col("victims") >= min_victims)

    is_exposed = trans_date.between(F.col("first_dt"), F.col("last_dt"))
    exposed_visits = lookup(visits, suspect_terminals, "terminal", "inner", is_exposed)
    exposed = anti_join(exposed_visits, incidents, "card_num").groupBy("terminal")
    exposed = exposed.agg(F.count_distinct("card_num").alias("exposed_cards"))
    return suspect_terminals.join(exposed, "terminal", "left").withColumns(
        {
            "exposed_cards": F.zeroifnull("exposed_cards"),
            "lift": F.try_divide(
                F.col("victims") / F.col("cards"), F.lit(baseline_rate or 0.0)
            ),
        }
    )
