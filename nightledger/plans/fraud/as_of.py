"""Evaluate fraud rules on deduplicated transactions using point-in-time data.

The nightly report checks past transactions against current documents and emits a row per stored
version. Summaries, cases and rankings use this stricter point-in-time evaluation instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions import rules
from nightledger.functions.values import full_name, matching_labels
from nightledger.model import TRANSACTION_ORDER
from nightledger.operators.sequences import SequencedRows, sequence_rows
from nightledger.plans import links
from nightledger.sources.tables import Tables, open_tables
from nightledger.storage.warehouse import publish_table


def fraud_report_as_of(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish one point-in-time alert per flagged transaction, with its first matching rule."""
    tables = open_tables(spark, data_dir)
    alerts = evaluate_fraud_rules(tables["fct_transactions"], tables).filter(
        F.isnotnull("rule_no")
    )
    report = alerts.select(
        "trans_id",
        F.col("trans_date").alias("event_dt"),
        "card_num",
        F.col("passport_num").alias("passport"),
        full_name().alias("fio"),
        "phone",
        "rule_no",
        rules.rule_label(F.col("rule_no")).alias("event_type"),
    )
    return publish_table(report, "rep_fraud_as_of", warehouse_dir)


def sequence_transactions(transactions: DataFrame, tables: Tables) -> SequencedRows:
    """Deduplicate transactions and add the terminal city and per-card lag and lead columns."""
    neighbour_specs = rules.previous_attempt_specs() | {
        "previous_dt": ("trans_date", -1),
        "next_dt": ("trans_date", 1),
        "next_city": ("city", 1),
    }
    with_city = links.with_city_as_of(transactions, tables)
    return sequence_rows(
        with_city,
        ["card_num"],
        TRANSACTION_ORDER,
        neighbour_specs,
        outline=transactions,
        distinct=True,
    )


def evaluate_fraud_rules(transactions: DataFrame, tables: Tables) -> DataFrame:
    """Return distinct transactions with cardholder, ``rules_met`` and first match (``rule_no``)."""
    has_card = F.isnotnull("card_num")
    time_to_next = F.col("next_dt") - F.col("trans_date")
    rule_conditions = rules.document_rules_at_transaction_time() | {
        rules.TWO_CITIES: has_card
        & rules.is_rapid_city_change(F.col("city"), F.col("next_city"), time_to_next),
        rules.AMOUNT_GUESSING: has_card & rules.is_amount_guessing(),
    }
    return links.with_holder_as_of(
        sequence_transactions(transactions, tables), tables
    ).withColumns(
        {
            "rules_met": matching_labels(rule_conditions),
            "rule_no": rules.first_matching_rule(rule_conditions),
        }
    )
