"""Streaming jobs that process files as they arrive in the inbox."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from nightledger.model import SCHEMAS, LoadRefused
from nightledger.plans.nightly.batch import NightlyBatch
from nightledger.sources.inbox import Inbox, read_deliveries
from nightledger.storage.files import literal_path
from nightledger.storage.warehouse import Warehouse
from nightledger.streaming.batches import checkpointed_writer, get_job_folder

log = logging.getLogger(__name__)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def inbox_writer(nightly_batch: NightlyBatch) -> DataStreamWriter:
    """Load every complete day, oldest first, whenever new files arrive.

    An incomplete day blocks later days until its missing files arrive. The warehouse tracks which
    days are loaded, so processing the same arrival twice is idempotent.
    """

    def on_arrival(files_df: DataFrame, batch_id: int) -> None:
        log.info("arrival %d brought %d files", batch_id, files_df.count())
        _load_pending_days(nightly_batch)

    return checkpointed_writer(
        _stream_new_files(nightly_batch.inbox), nightly_batch.warehouse, "inbox"
    ).foreachBatch(on_arrival)


def polling_writer(nightly_batch: NightlyBatch) -> DataStreamWriter:
    """Like ``inbox_writer``, but poll the inbox on every trigger and load whenever it changes.

    A file stream reports each path only once, so it misses files that are corrected in place or
    redelivered under the same name. A rejected day is not retried until the inbox changes.
    """
    previous_files = None

    def poll_inbox(trigger_df: DataFrame, batch_id: int) -> None:
        nonlocal previous_files
        pending_files = nightly_batch.inbox.waiting_files()
        if pending_files != previous_files:
            _load_pending_days(nightly_batch)
            previous_files = pending_files

    rate_stream = (
        nightly_batch.inbox.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return checkpointed_writer(
        rate_stream, nightly_batch.warehouse, "inbox_polls"
    ).foreachBatch(poll_inbox)


def create_landing_stream(
    inbox: Inbox, kind: str, warehouse: Warehouse
) -> tuple[DataStreamWriter, DataFrame]:
    """Return a writer that lands new files of one kind as Parquet, and a stream of the landed rows.

    The stream is the live input for downstream jobs. Any number of jobs can consume it, while each
    file is unpacked and its rows numbered only once. Source files remain in the inbox.
    """
    job_name = f"landing_{kind}"
    landing_dir = f"{get_job_folder(warehouse, job_name)}/landed"
    warehouse.files.make_folder(landing_dir)

    def land_files(files_df: DataFrame, batch_id: int) -> None:
        new_paths = {path for (path,) in files_df.collect()}
        deliveries = inbox.deliveries(
            lambda file: file.kind == kind and file.path in new_paths
        )
        if deliveries and not warehouse.files.exists(f"{landing_dir}/{batch_id}"):
            staging_dir = f"{landing_dir}-{uuid4().hex}"
            read_deliveries(deliveries, kind).write.parquet(staging_dir)
            warehouse.files.move(staging_dir, f"{landing_dir}/{batch_id}")

    writer = checkpointed_writer(
        _stream_new_files(inbox), warehouse, job_name
    ).foreachBatch(land_files)
    return writer, inbox.spark.readStream.schema(SCHEMAS[kind]).parquet(
        f"{literal_path(landing_dir)}/*"
    )


def _load_pending_days(nightly_batch: NightlyBatch) -> None:
    try:
        for run in nightly_batch.run_backlog():
            log.info("loaded %s", run.day)
    except LoadRefused as error:
        log.warning("waiting: %s", error)


def _stream_new_files(inbox: Inbox) -> DataFrame:
    """Return a stream with the ``path`` of each new file, without reading file contents."""
    return (
        inbox.spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(recursiveFileLookup=True, ignoreMissingFiles=True)
        .load(literal_path(inbox.folder))
        .select("path")
    )
