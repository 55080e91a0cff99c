"""Keep the disk usage of a multi-step job close to that of its largest step."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from nightledger.session import setting
from nightledger.storage.scratch import ScratchScope, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def stepwise(spark: SparkSession) -> Iterator[ScratchScope]:
    """Open a scratch scope in which Spark deletes each step's shuffle files once it is written.

    The files are not needed to recover from executor loss, as later steps read from shared storage.
    """
    with setting(spark, _SHUFFLE_CLEANUP_CONF, True), scratch_scope() as scope:
        yield scope
