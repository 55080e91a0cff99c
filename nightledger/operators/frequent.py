"""Find frequent values (heavy hitters) without shuffling rare values."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_frequent_values(df: DataFrame, support: float) -> DataFrame:
    """Return ``column``, ``value``, ``estimate`` and ``total`` for frequent string values.

    Each batch reports only values whose relative frequency exceeds ``support / 4``, so estimates
    never overcount, and undercount by at most that fraction of the total. Every value with a
    frequency of at least ``support`` is returned, and none below ``0.75 * support``.
    """
    tolerance = support / 4

    def count_batch_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.schema.names:
                counts = pc.value_counts(batch[name].drop_null())
                frequent = counts.filter(
                    pc.greater(counts.field("counts"), tolerance * len(batch))
                )
                columns = [
                    pa.repeat(name, len(frequent)),
                    frequent.field("values"),
                    frequent.field("counts"),
                ]
                yield pa.record_batch(columns, names=["column", "value", "seen"])

    total = df.count()
    return (
        df.mapInArrow(count_batch_values, "column string, value string, seen bigint")
        .groupBy("column", "value")
        .agg(
            F.sum("seen").alias("estimate"), F.lit(total).cast("bigint").alias("total")
        )
        .filter(F.col("estimate") >= (support - tolerance) * total)
    )
