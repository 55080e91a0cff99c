"""Running Arrow functions on batches of even size in bytes, however long their rows are."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightledger.llm.support.arrays import lengths_to_offsets, run_offsets, run_starts

BATCH_BYTES = 2 << 20

# Takes a batch, and returns the columns of any number of result rows.
BatchFunction = Callable[[pa.RecordBatch], Sequence[np.ndarray | pa.Array | list]]


def map_batches(
    rows: DataFrame, compute: BatchFunction, schema: str | StructType
) -> DataFrame:
    """Apply ``compute`` to batches that exceed ``BATCH_BYTES`` by at most one row."""
    return _map_in_arrow(
        rows, lambda batches: rebatch_by_bytes(batches, BATCH_BYTES), compute, schema
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: BatchFunction,
    schema: str,
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``compute`` to batches of whole groups, which are sorted by their integer ``keys``.

    Unlike ``applyInArrow`` this makes one call for many small groups. The caller bounds their size.
    """
    grouped = rows.repartition(*keys).sortWithinPartitions(*keys)
    return _map_in_arrow(
        grouped,
        lambda batches: rebatch_by_groups(batches, keys, limit),
        compute,
        schema,
    )


def map_column(
    rows: DataFrame,
    column: str,
    keep: Sequence[str],
    compute: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """For each row, the columns to ``keep`` and those that ``compute`` makes from one column.

    A computed column replaces a kept one of its name. If the one column is text, bytes that are no
    UTF-8 become U+FFFD, also where it is kept.
    """
    made = StructType.fromDDL(schema)
    kept = [name for name in keep if name.lower() not in made.names]
    sent = list(dict.fromkeys([column, *kept]))
    quoted = ["`{}`".format(name.replace("`", "``")) for name in sent[1:]]
    is_text = dict(rows.dtypes)[column] in ("string", "void")
    source = (
        F.make_valid_utf8(F.col(column).cast("string")) if is_text else F.col(column)
    )
    given = rows.select(source, *quoted).toDF(
        *(f"given_{at}" for at in range(len(sent)))
    )
    places = [sent.index(name) for name in kept]
    fields = StructType([*(given.schema[at] for at in places), *made.fields])

    def extend(batch: pa.RecordBatch) -> list:
        return [*batch.select(places).columns, *compute(batch.column(0))]

    return map_batches(given, extend, fields).toDF(*kept, *made.names)


def as_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(run_offsets(_byte_offsets(batch)[:-1] // limit)):
            yield batch.slice(start, end - start)


def rebatch_by_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], limit: int
) -> Iterator[pa.RecordBatch]:
    held, passed, lot, last_key = [], 0, 0, None
    for batch in filter(len, batches):
        columns, offsets = as_numpy(batch, *keys), passed + _byte_offsets(batch)
        opens_group = run_starts(*columns)
        opens_group[0] = [column[0] for column in columns] != last_key
        starts = np.flatnonzero(opens_group)
        lots = np.append(lot, offsets[starts] // limit)
        done = 0
        for cut in starts[np.diff(lots) > 0]:
            yield pa.concat_batches([*held, batch.slice(done, cut - done)])
            held, done = [], cut
        held.append(batch.slice(done))
        passed = offsets[-1]
        lot = lots[-1]
        last_key = [column[-1] for column in columns]
    if held:
        yield pa.concat_batches(held)


def _map_in_arrow(
    rows: DataFrame, rebatch: Callable, compute: BatchFunction, schema: str | StructType
) -> DataFrame:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(fields)

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            yield pa.RecordBatch.from_arrays(list(compute(batch)), schema=arrow_schema)
        # The worker may now wait a long time for its next task.
        pa.default_memory_pool().release_unused()

    task.__name__ = getattr(compute, "func", compute).__name__
    return rows.mapInArrow(task, fields)


def _byte_offsets(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), 8 * batch.num_columns)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += 8 * column.value_lengths().fill_null(0).to_numpy()
        elif column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return lengths_to_offsets(sizes)
