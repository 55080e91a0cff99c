"""Reconcile the nightly fraud report against point-in-time rule evaluation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.times import day_of
from nightledger.plans.fraud.as_of import evaluate_fraud_rules
from nightledger.plans.fraud.report import build_report
from nightledger.sources.tables import open_tables
from nightledger.storage.calendar import get_last_run_time


def fraud_report_reconciliation(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Compare the nightly report with point-in-time alerts, by day and rule.

    The report has no transaction ID, so events are keyed by timestamp, passport and rule. An event
    is ``confirmed`` if it appears in both, ``unconfirmed`` if only in the nightly report, and
    ``missed`` if only in the point-in-time alerts. ``report_lines`` counts report rows, including
    duplicates.
    """
    tables = open_tables(spark, data_dir)
    run_time = run_time or get_last_run_time(tables)
    event_keys = ["event_dt", "passport", "rule_no"]
    nightly_alerts = build_report(tables, run_time).select(
        *event_keys, F.lit(True).alias("nightly")
    )
    as_of_alerts = (
        evaluate_fraud_rules(tables["fct_transactions"], tables)
        .filter(F.isnotnull("rule_no"))
        .select("trans_date", "passport_num", "rule_no", F.lit(False))
    )
    events = (
        nightly_alerts.union(as_of_alerts)
        .groupBy(*event_keys)
        .agg(
            F.count_if("nightly").alias("lines"),
            F.bool_or(~F.col("nightly")).alias("holds"),
        )
    )
    return events.groupBy(day_of("event_dt").alias("trans_day"), "rule_no").agg(
        F.sum("lines").alias("report_lines"),
        F.count_if(F.expr("lines > 0 AND holds")).alias("confirmed"),
        F.count_if(F.expr("NOT holds")).alias("unconfirmed"),
        F.count_if(F.expr("lines = 0")).alias("missed"),
    )
