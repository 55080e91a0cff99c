"""Update stored alerts incrementally, without re-evaluating every transaction."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.rules import CITY_CHANGE_WINDOW, AMOUNT_GUESSING_WINDOW
from nightledger.functions.times import (
    bucket_number,
    day_of,
    interval_lit,
    start_of_day,
    timestamp_ntz_lit,
)
from nightledger.model import TRANSACTION_COLUMNS
from nightledger.operators.lookups import lookup
from nightledger.operators.rows import collect_distinct_dates, union_all
from nightledger.plans.fraud.as_of import evaluate_fraud_rules
from nightledger.plans.links import get_card_transactions
from nightledger.sources.tables import TableFolder, Tables, open_tables
from nightledger.sources.transaction_files import filter_well_formed
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Draft, Snapshot, Warehouse

ALERTS_TABLE = "fraud_alerts"
ALERT_CHANGES_TABLE = "fraud_alert_changes"

# Alerts are stored per card because the same transaction ID can occur on several cards.
ALERT_COLUMNS = ["trans_id", "event_dt", "rule_no"]
_STORED_COLUMNS = [*ALERT_COLUMNS, "card_num"]
_MAX_RULE_WINDOW = max(CITY_CHANGE_WINDOW, AMOUNT_GUESSING_WINDOW)


def fraud_alerts_incremental(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update stored alerts for incoming transactions and return the alerts added and withdrawn.

    A late-arriving transaction can complete or interrupt a pattern among stored transactions.
    If the alerts table does not exist, it is first built from the stored transactions. Earlier
    batches must already be loaded, and changes to the history tables are not detected.
    """
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if ALERTS_TABLE not in warehouse.snapshot():
        with warehouse.update() as draft:
            draft.replace(
                ALERTS_TABLE,
                build_alerts(get_card_transactions(tables), tables),
                day_of("event_dt"),
            )
    with warehouse.update() as draft:
        return update_alerts(
            draft, filter_well_formed(tables["transaction_lines"]), tables
        )


def build_alerts(transactions: DataFrame, tables: Tables) -> DataFrame:
    """Return the distinct alerts raised by ``transactions``, in the alerts table schema."""
    flagged = evaluate_fraud_rules(transactions, tables).filter(F.isnotnull("rule_no"))
    return (
        flagged.withColumnRenamed("trans_date", "event_dt")
        .select(*_STORED_COLUMNS)
        .distinct()
    )


def update_alerts(
    draft: Draft, new_transactions: DataFrame, tables: Snapshot | TableFolder
) -> DataFrame:
    """Update stored alerts for ``new_transactions``, rewriting only changed date partitions."""
    alert_changes = materialize(
        _compute_alert_changes(draft, new_transactions, tables), "differences"
    )
    inserts, deletes = (
        alert_changes.filter(condition).select(*_STORED_COLUMNS)
        for condition in ("gained", "NOT gained")
    )

    changed_days = collect_distinct_dates(alert_changes, "event_dt")
    old_alerts = draft.days(ALERTS_TABLE, lambda day: day in changed_days)
    unchanged_alerts = old_alerts.join(deletes, _STORED_COLUMNS, "left_anti")
    draft.detach_days(ALERTS_TABLE, lambda day: day in changed_days)
    new_alerts = draft.append(
        ALERTS_TABLE, unchanged_alerts.unionByName(inserts), day_of("event_dt")
    )

    changes_by_kind = {
        "added": inserts.select(*ALERT_COLUMNS).subtract(
            old_alerts.select(*ALERT_COLUMNS)
        ),
        "withdrawn": deletes.select(*ALERT_COLUMNS).subtract(
            new_alerts.select(*ALERT_COLUMNS)
        ),
    }
    labelled_changes = (
        df.withColumn("change_kind", F.lit(kind))
        for kind, df in changes_by_kind.items()
    )
    return draft.replace(ALERT_CHANGES_TABLE, union_all(labelled_changes))


def get_affected_days(new_transactions: DataFrame) -> set[date]:
    """Return the dates that may contain affected alerts or the transactions they depend on."""
    window_bounds = F.array(
        *(
            F.col("trans_date") + interval_lit(sign * 3 * _MAX_RULE_WINDOW)
            for sign in (-1, 1)
        )
    )
    return set(
        collect_distinct_dates(
            new_transactions.select(F.explode(window_bounds).alias("time")), "time"
        )
    )


def _compute_alert_changes(
    draft: Draft, new_transactions: DataFrame, tables: Snapshot | TableFolder
) -> DataFrame:
    """Re-evaluate each card's hours around its new transactions and diff against stored alerts.

    No rule window exceeds an hour, so a new transaction can only change alerts in its own hourly
    bucket and the two adjacent ones. Evaluating those requires one more bucket on either side.
    """
    new_transactions = new_transactions.filter(F.isnotnull("card_num")).select(
        *TRANSACTION_COLUMNS
    )
    new_transactions = materialize(new_transactions, "arrivals")
    affected_days = get_affected_days(new_transactions)
    stored_transactions = tables.days(
        "fct_transactions", lambda day: day in affected_days
    )
    # A lower bound allows data skipping even when the table is not partitioned by date.
    lower_bound = timestamp_ntz_lit(start_of_day(min(affected_days, default=date.max)))
    hour_buckets = (
        new_transactions.withColumn(
            "distance", F.explode(F.sequence(F.lit(-2), F.lit(2)))
        )
        .groupBy(_card_hour_key("trans_date", F.col("distance")))
        .agg(F.min(F.abs("distance")).alias("distance"))
    )
    context_hours = materialize(hour_buckets, "hours")
    affected_hours = context_hours.filter("distance <= 1")

    def filter_to_card_hours(
        df: DataFrame, time_column: str, card_hours: DataFrame
    ) -> DataFrame:
        keyed = df.filter(F.col(time_column) >= lower_bound).select(
            "*", _card_hour_key(time_column)
        )
        return lookup(keyed, card_hours, "card_hour", "left_semi").drop("card_hour")

    context_transactions = filter_to_card_hours(
        stored_transactions, "trans_date", context_hours
    ).unionByName(new_transactions)
    diff_inputs = (
        build_alerts(materialize(context_transactions, "nearby"), tables).withColumn(
            "gained", F.lit(True)
        ),
        draft.days(ALERTS_TABLE, lambda day: day in affected_days).withColumn(
            "gained", F.lit(False)
        ),
    )
    return (
        filter_to_card_hours(union_all(diff_inputs), "event_dt", affected_hours)
        .groupBy(*_STORED_COLUMNS)
        .agg(F.count("*").alias("sides"), F.bool_or("gained").alias("gained"))
        .filter("sides = 1")
    )


def _card_hour_key(time_column: str, offset: Column | int = 0) -> Column:
    hour_bucket = bucket_number(F.col(time_column), _MAX_RULE_WINDOW) + offset
    return F.concat_ws(" ", hour_bucket, "card_num").alias("card_hour")
