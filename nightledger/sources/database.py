"""JDBC reader for the operational database."""

from collections.abc import Mapping
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from nightledger.model import SCHEMAS, Entity
from nightledger.sources.operational import conform_columns

SETTINGS_PREFIX = "spark.nightledger.source."
_DEFAULT_CONNECTIONS = 8


class DatabaseSource:
    """Reads changed rows and key lists over parallel JDBC connections.

    ``settings`` requires ``url`` and accepts ``connections``, ``table.<entity>`` and any Spark JDBC
    reader option, such as ``user``, ``password`` or ``sessionInitStatement``. These options are
    passed only to the reader.
    """

    def __init__(self, spark: SparkSession, settings: Mapping[str, str]):
        options = {"fetchsize": "10000", **settings}
        if "url" not in options:
            raise ValueError(
                f"set {SETTINGS_PREFIX}url to the address of the source database"
            )
        self._spark = spark
        self._url = options.pop("url")
        self._connections = int(options.pop("connections", _DEFAULT_CONNECTIONS))
        self._tables = {
            name: options.pop(name) for name in settings if name.startswith("table.")
        }
        self._options = options

    @classmethod
    def from_session(cls, spark: SparkSession) -> "DatabaseSource":
        """Create a source from the session's ``spark.nightledger.source.*`` settings."""
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, settings)

    def table(self, entity: Entity) -> DataFrame:
        return _cast_to_source_schema(self._read(entity), entity)

    def changes(self, entity: Entity, watermark: datetime) -> DataFrame:
        """Read rows changed after the watermark, pushing the predicate down to the database."""
        watermark_sql = _jdbc_timestamp_literal(watermark)
        predicate = f"update_dt > {watermark_sql} OR (update_dt IS NULL AND create_dt > {watermark_sql})"
        return conform_columns(
            _cast_to_source_schema(self._read(entity, predicate), entity)
        )

    def keys(self, entity: Entity) -> DataFrame:
        return conform_columns(self.table(entity)).select(entity.key)

    def _read(self, entity: Entity, condition: str = "1 = 1") -> DataFrame:
        # Read timestamps as strings, since JDBC timestamps would shift with the JVM's time zone.
        timestamp_columns = [
            f.name
            for f in _get_source_schema(entity)
            if f.dataType == TimestampNTZType()
        ]
        options = {
            **self._options,
            "customSchema": ", ".join(f"{name} string" for name in timestamp_columns),
        }
        table = self._tables.get(f"table.{entity.name}", entity.name)
        predicates = [
            f"({predicate}) AND ({condition})" for predicate in self._ranges(table)
        ]
        return self._spark.read.jdbc(
            self._url, table, predicates=predicates, properties=options
        )

    def _ranges(self, table: str) -> list[str]:
        """Return one partition predicate per connection; every row matches exactly one.

        Partitioning by creation time means concurrent updates cannot move rows between ranges.
        """
        bounds_query = f"(SELECT MIN(create_dt) AS oldest, MAX(create_dt) AS newest FROM {table}) bounds"
        options = {**self._options, "customSchema": "oldest string, newest string"}
        min_ts, max_ts = (
            self._spark.read.jdbc(self._url, bounds_query, properties=options)
            .selectExpr(
                "CAST(oldest AS timestamp_ntz)", "CAST(newest AS timestamp_ntz)"
            )
            .first()
        )
        if min_ts == max_ts or self._connections < 2:
            return ["1 = 1"]
        stride = (max_ts - min_ts) / self._connections
        timestamps = {
            (min_ts + stride * n).replace(microsecond=0)
            for n in range(1, self._connections)
        }
        boundaries = list(map(_jdbc_timestamp_literal, sorted(timestamps)))
        return [
            f"create_dt < {boundaries[0]} OR create_dt IS NULL",
            *(
                f"create_dt >= {low} AND create_dt < {high}"
                for low, high in pairwise(boundaries)
            ),
            f"create_dt >= {boundaries[-1]}",
        ]


def _jdbc_timestamp_literal(time: datetime) -> str:
    """Format a timestamp in JDBC escape syntax, which is independent of the database's format."""
    return f"{{ts '{time.isoformat(sep=' ')}'}}"


def _cast_to_source_schema(df: DataFrame, entity: Entity) -> DataFrame:
    return df.select(
        *(
            F.col(f.name).cast(f.dataType).alias(f.name)
            for f in _get_source_schema(entity)
        )
    )


def _get_source_schema(entity: Entity) -> StructType:
    return StructType.fromDDL(SCHEMAS[entity.source])
