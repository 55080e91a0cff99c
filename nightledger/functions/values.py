"""Null-safe helpers for sorting, comparing and combining values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.model import Entity


def sort_key(columns: Sequence[str]) -> Column:
    """Return a struct that sorts like ``ORDER BY columns``, ascending with nulls last."""
    fields = ", ".join(f"{name} IS NULL AS {name}_missing, {name}" for name in columns)
    return F.expr(f"struct({fields})")


def is_distinct_from(left: Column, right: Column) -> Column:
    """Check for null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~left.eqNullSafe(right)


def null_as_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def matching_labels(conditions: Mapping[str, Column] | Mapping[int, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return F.array_compact(
        F.array(*(F.when(cond, label) for label, cond in conditions.items()))
    )


def full_name() -> Column:
    """Join last name, first name and patronymic. Null parts are empty but keep their separator."""
    parts = ("last_name", "first_name", "patronymic")
    return F.concat_ws(" ", *(F.coalesce(part, F.lit("")) for part in parts))


def entity_columns(entity: Entity) -> tuple[Column, Column]:
    """Return ``entity`` and ``entity_key``, which identify a row in multi-entity reports."""
    return F.lit(entity.name).alias("entity"), F.col(entity.key).alias("entity_key")
