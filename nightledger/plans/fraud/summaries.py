"""Summarize alerts by day, client and terminal, and measure sensitivity to rule thresholds."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.functions import rules
from nightledger.functions.measures import sum_amounts
from nightledger.functions.times import DAY, bucket_number, day_of, interval_lit
from nightledger.operators.lookups import lookup
from nightledger.operators.rows import literal_rows
from nightledger.operators.time_blocks import session_start
from nightledger.plans import links
from nightledger.plans.fraud.as_of import sequence_transactions, evaluate_fraud_rules
from nightledger.sources.tables import open_tables
from nightledger.storage.scratch import materialize


def fraud_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's daily hits and how many are reported with it as the first matching rule."""
    tables = open_tables(spark, data_dir)
    hits = evaluate_fraud_rules(tables["fct_transactions"], tables).select(
        day_of("trans_date").alias("trans_day"),
        "card_num",
        "amt",
        F.col("rule_no").alias("reported_as"),
        F.explode("rules_met").alias("met"),
    )
    return hits.groupBy("trans_day", F.col("met").alias("rule_no")).agg(
        F.count("*").alias("hits"),
        F.count_if(F.col("met") == F.col("reported_as")).alias("reported"),
        F.count_distinct("card_num").alias("cards"),
        sum_amounts().alias("total_amt"),
    )


def client_alert_cases(
    spark: SparkSession, data_dir: str, quiet: timedelta = DAY
) -> DataFrame:
    """Sessionize each client's alerts into cases; a gap longer than ``quiet`` starts a new case."""
    tables = open_tables(spark, data_dir)
    alerts = evaluate_fraud_rules(tables["fct_transactions"], tables).dropna(
        subset=["rule_no", "client_id"]
    )
    card_stats = alerts.groupBy(
        "client_id",
        bucket_number(F.col("trans_date"), quiet).alias("bucket"),
        "card_num",
    ).agg(
        F.min("trans_date").alias("first_dt"),
        F.max("trans_date").alias("last_dt"),
        F.count("*").alias("alerts"),
        F.min("rule_no").alias("top_rule"),
        F.sum("amt").alias("amt"),
    )
    card_stats = materialize(card_stats, "alerts")
    case_starts = (
        card_stats.groupBy("client_id", "bucket")
        .agg(F.min("first_dt").alias("first_dt"), F.max("last_dt").alias("last_dt"))
        .withColumn("opened_dt", session_start("client_id", quiet, gap_joins=True))
        .select("client_id", "bucket", "opened_dt")
    )
    return (
        card_stats.join(case_starts, ["client_id", "bucket"])
        .groupBy("client_id", "opened_dt")
        .agg(
            F.max("last_dt").alias("closed_dt"),
            F.sum("alerts").alias("alerts"),
            F.count_distinct("card_num").alias("cards"),
            F.min("top_rule").alias("top_rule"),
            sum_amounts().alias("total_amt"),
        )
    )


def terminal_risk_ranking(
    spark: SparkSession, data_dir: str, top: int = 10, min_transactions: int = 20
) -> DataFrame:
    """Rank the terminals in each city by alert rate."""
    tables = open_tables(spark, data_dir)
    alert_rates = (
        evaluate_fraud_rules(tables["fct_transactions"], tables)
        .groupBy("terminal")
        .agg(F.count("*").alias("transactions"), F.count("rule_no").alias("alerts"))
        .filter((F.col("transactions") >= min_transactions) & (F.col("alerts") > 0))
        .withColumn("alert_rate", F.col("alerts") / F.col("transactions"))
    )
    rank_window = Window.partitionBy("city").orderBy(
        F.desc("alert_rate"), F.desc("alerts"), "terminal"
    )
    return (
        lookup(
            alert_rates, links.get_current_cities(tables).dropna(), "terminal", "inner"
        )
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top)
        .withColumnRenamed("terminal", "terminal_id")
        .select(
            "city", "rank_no", "terminal_id", "transactions", "alerts", "alert_rate"
        )
    )


def rule_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    limit_minutes: Sequence[int] = (5, 10, 20, 60, 120, 240),
) -> DataFrame:
    """Count the alerts that the two sequence rules would raise at each time threshold."""
    tables = open_tables(spark, data_dir)
    max_limit = timedelta(minutes=max(limit_minutes))
    time_to_next = F.col("next_dt") - F.col("trans_date")
    time_since_first = F.col("trans_date") - F.col("first.trans_date")
    is_city_change = rules.is_rapid_city_change(
        F.col("city"), F.col("next_city"), time_to_next, max_limit
    )
    durations = {
        rules.TWO_CITIES: F.when(is_city_change, time_to_next),
        rules.AMOUNT_GUESSING: F.when(
            rules.is_amount_guessing(max_limit), time_since_first
        ),
    }
    duration_map = F.map_from_arrays(
        F.lit(list(durations)), F.array(*durations.values())
    )
    sequenced = sequence_transactions(links.get_card_transactions(tables), tables)
    alert_counts = (
        sequenced.rows.select(
            "card_num", F.explode(duration_map).alias("rule_no", "duration")
        )
        .filter(F.isnotnull("duration"))
        .withColumn("limit_minutes", F.explode(F.lit(list(limit_minutes))))
        .filter(
            F.col("duration")
            < interval_lit(timedelta(minutes=1)) * F.col("limit_minutes")
        )
        .groupBy("rule_no", "limit_minutes")
        .agg(F.count("*").alias("alerts"), F.count_distinct("card_num").alias("cards"))
    )
    grid = [(rule_no, minutes) for rule_no in durations for minutes in limit_minutes]
    thresholds = literal_rows(spark, grid, "rule_no int, limit_minutes int")
    return thresholds.join(alert_counts, ["rule_no", "limit_minutes"], "left").fillna(0)
