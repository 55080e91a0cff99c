"""Erase the personal data (PII) of former clients."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.values import full_name
from nightledger.model import CLIENTS
from nightledger.operators.lookups import anti_join, lookup
from nightledger.operators.rows import union_all
from nightledger.plans.fraud.report import (
    REPORT,
    TRACED_REPORT,
    expose_report,
    fraud_report,
)
from nightledger.plans.fraud.report_blocks import NO_HOLDER
from nightledger.plans.links import with_blacklist_date
from nightledger.sources.tables import open_tables, open_warehouse
from nightledger.storage.scratch import scratch_scope, create_temporary_folder
from nightledger.storage.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

FORMER_CLIENTS = "former_clients"


def former_clients_erasure(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Erase former clients' PII from the history and report, and count the remaining PII values.

    Former clients are those missing from the source. Any who ever had a blacklisted passport are
    exempt; ``former_clients`` records who was erased and who was exempt. No rows are added or
    removed. If the warehouse has no report, a temporary one is built in scratch space first.
    Superseded folders from earlier runs are logged, not deleted; see ``find_unerased_folders``.
    """
    source_clients = open_tables(spark, data_dir)[CLIENTS.source]
    warehouse = open_warehouse(
        spark, data_dir, warehouse_dir, [CLIENTS.history, "fct_blacklist"]
    )
    with scratch_scope(), warehouse.update() as draft:
        history, report = draft[CLIENTS.history], _build_traced_report(draft, data_dir)
        former_client_history = with_blacklist_date(
            anti_join(history, source_clients, CLIENTS.key), draft["fct_blacklist"]
        )
        former_clients = former_client_history.groupBy(CLIENTS.key).agg(
            (F.count("listed_since") == 0).alias("erased")
        )
        clients_to_erase = draft.replace(FORMER_CLIENTS, former_clients).filter(
            "erased"
        )

        def erase_pii(
            table_name: str, df: DataFrame, replacements: dict[str, str | None]
        ) -> DataFrame:
            redacted_columns = {
                column: F.when(F.col("erased"), replacement).otherwise(F.col(column))
                for column, replacement in replacements.items()
            }
            redacted = lookup(df, clients_to_erase, CLIENTS.key).withColumns(
                redacted_columns
            )
            return draft.replace(table_name, redacted.drop("erased"))

        history = erase_pii(CLIENTS.history, history, dict.fromkeys(CLIENTS.attributes))
        report_replacements = {"passport": None, "fio": NO_HOLDER["fio"], "phone": None}
        report = expose_report(
            draft, erase_pii(TRACED_REPORT, report, report_replacements)
        )
    for folder in find_unerased_folders(warehouse):
        log.warning("still holds erased data, and should be deleted: %s", folder)

    remaining_pii = {
        CLIENTS.history: history.select("passport_num", full_name(), "phone"),
        REPORT: report.select("passport", "fio", "phone"),
    }
    columns = ("table_name", "passport", "fio", "phone")
    combined_pii = union_all(
        df.select(F.lit(name), "*").toDF(*columns) for name, df in remaining_pii.items()
    )
    return combined_pii.groupBy(*columns).agg(F.count("*").alias("row_count"))


def find_unerased_folders(warehouse: Warehouse) -> list[str]:
    """Return the superseded client history and report folders written by earlier runs."""
    table_prefixes = tuple(
        f"{warehouse.root}/{name}/" for name in (CLIENTS.history, TRACED_REPORT)
    )
    return [
        folder
        for folder in warehouse.unused_folders(1)
        if folder.startswith(table_prefixes)
    ]


def _build_traced_report(draft: Draft, data_dir: str) -> DataFrame:
    if TRACED_REPORT in draft:
        return draft[TRACED_REPORT]
    scratch_dir = create_temporary_folder(draft.spark, "report")
    fraud_report(draft.spark, data_dir, scratch_dir)
    return open_tables(draft.spark, scratch_dir)[TRACED_REPORT]
