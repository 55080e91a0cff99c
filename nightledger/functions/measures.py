"""Predicates and aggregates over transaction rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The result codes reported by the card processor. Any other value counts as neither outcome.
SUCCESS = "SUCCESS"
REJECT = "REJECT"

MONEY_TOTAL_TYPE = "decimal(28,2)"


def is_successful(column: str = "oper_result") -> Column:
    return F.col(column) == SUCCESS


def is_rejected(column: str = "oper_result") -> Column:
    return F.col(column) == REJECT


def is_nighttime() -> Column:
    return F.hour("trans_date") < 6


def sum_amounts(amount: Column | str = "amt") -> Column:
    """Return the exact sum of a group's amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_successful_amounts() -> Column:
    """Return the total amount of a group's successful transactions."""
    return sum_amounts(F.when(is_successful(), F.col("amt")))
