"""Find the few keys shared by multiple owners in a very large set of 64-bit keys."""

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from nightledger.llm.support.arrays import (
    to_binary_array,
    run_offsets,
    splitmix64,
    text_buffer,
)
from nightledger.llm.support.batches import map_batches, map_groups
from nightledger.session import get_parallelism

Records = dict[str, np.ndarray]

_RECORDS_PER_PARTITION = 200_000
_PARTITIONS_PER_TASK = 4
_NUMPY_TYPES = {"long": np.int64, "int": np.int32, "boolean": np.bool_}


def find_shared_keys(
    df: DataFrame,
    make_records: Callable[[pa.RecordBatch], Records],
    estimated_records: int,
    extra_fields: Mapping[str, str],
    passive_col: str | None = None,
) -> DataFrame:
    """Return the records ``(key, owner, *extra_fields)`` whose key is shared with another owner.

    ``make_records`` converts a batch of rows to records, about ``estimated_records`` in total.
    ``df`` must have an ``owner`` column, and rows with the same owner must be identical.
    Records flagged in ``passive_col`` match unflagged records, but need not match each other.
    If an owner has duplicate records for a shared key, at least one of them is returned.

    Records are shuffled as packed binary columns, and only matches become Spark rows. A key shared
    within a batch is already a confirmed match: one of its records goes to the key's partition and
    the rest are salted by owner, so a hot key does not send all its records to one task.
    """
    spark_types = {"key": "long", "owner": "long", **extra_fields}
    dtypes = {
        name: np.dtype(_NUMPY_TYPES[type_name])
        for name, type_name in spark_types.items()
    }
    dtypes["proven"] = np.dtype(bool)
    n_partitions = max(
        estimated_records // _RECORDS_PER_PARTITION,
        _PARTITIONS_PER_TASK * get_parallelism(df.sparkSession),
    )

    def partition_records(batch: pa.RecordBatch) -> list:
        raw_records = {
            name: values.astype(dtypes[name])
            for name, values in make_records(batch).items()
        }
        records, key_codes = _deduplicate_records(raw_records)
        records["proven"] = np.bincount(key_codes)[key_codes] > 1
        is_first = np.diff(np.maximum.accumulate(key_codes), prepend=-1) > 0
        partition_ids = (
            splitmix64(
                splitmix64(records["key"]) + splitmix64(records["owner"]) * ~is_first
            )
            % n_partitions
        )
        order = np.argsort(
            partition_ids.astype(np.min_scalar_type(n_partitions)), kind="stable"
        )
        offsets = run_offsets(partition_ids[order])
        columns = [records[name][order] for name in dtypes]
        packed = [
            to_binary_array(col.view(np.uint8), offsets * col.itemsize)
            for col in columns
        ]
        return [partition_ids[order[offsets[:-1]]].astype(np.int64), *packed]

    def match_keys(batch: pa.RecordBatch) -> list:
        unpacked = {
            name: text_buffer(batch[name])[0].view(dtype)
            for name, dtype in dtypes.items()
        }
        confirmed_keys = unpacked["key"][unpacked["proven"]]
        records, key_codes = _deduplicate_records(unpacked)
        is_shared = np.bincount(key_codes) > 1
        if passive_col:
            is_shared &= np.bincount(key_codes, ~records[passive_col]) > 0
        is_match = is_shared[key_codes] | pd.Index(records["key"]).isin(confirmed_keys)
        return [records[name][is_match] for name in spark_types]

    packed_schema = ", ".join(["part long", *(f"{name} binary" for name in dtypes)])
    record_schema = ", ".join(
        f"{name} {type_name}" for name, type_name in spark_types.items()
    )
    # A record's partition depends on its batch, so sort to keep task retries deterministic.
    packed_df = map_batches(
        df.sortWithinPartitions("owner"), partition_records, packed_schema
    )
    return map_groups(packed_df, ["part"], match_keys, record_schema)


def _deduplicate_records(records: Records) -> tuple[Records, np.ndarray]:
    """Return one record per key and owner, plus key codes assigned in order of first appearance."""
    key_codes, _ = pd.factorize(records["key"])
    owner_codes, unique_owners = pd.factorize(records["owner"])
    is_first = ~pd.Index(key_codes * len(unique_owners) + owner_codes).duplicated()
    return {name: values[is_first] for name, values in records.items()}, key_codes[
        is_first
    ]
