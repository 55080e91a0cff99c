"""Stage all pending inbox workbooks, reading each in a separate task."""

from pyspark.sql import DataFrame

from nightledger.plans.ingest.blacklist import entries_after
from nightledger.sources.inbox import Inbox
from nightledger.sources.workbooks import read_workbooks
from nightledger.storage.warehouse import Warehouse
from nightledger.storage.watermarks import read_watermarks


def stage_terminal_workbooks(inbox: Inbox, warehouse: Warehouse) -> DataFrame:
    """Overwrite the terminal staging table with the rows of the pending terminal workbooks."""
    with warehouse.update() as draft:
        return draft.replace(
            "stg_terminals", _read_sheet_rows(inbox, "terminal_sheets")
        )


def stage_blacklist_workbooks(inbox: Inbox, warehouse: Warehouse) -> DataFrame:
    """Overwrite the blacklist staging table with the pending entries newer than the watermark."""
    with warehouse.update() as draft:
        watermark = read_watermarks(draft)["blacklist"]
        new_entries = entries_after(
            _read_sheet_rows(inbox, "blacklist_sheets"), watermark
        )
        return draft.replace("stg_blacklist", new_entries)


def _read_sheet_rows(inbox: Inbox, kind: str) -> DataFrame:
    paths = [file.path for file in inbox.waiting_files() if file.kind == kind]
    return read_workbooks(inbox.spark, paths, kind).withColumnRenamed(
        "row_no", "sheet_row"
    )
