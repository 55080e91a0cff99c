"""The four fraud rules, expressed as predicates on enriched transactions."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.functions.measures import is_rejected, is_successful
from nightledger.functions.times import interval_lit

# Rule numbers in priority order: a transaction is reported under the lowest one it matches.
PASSPORT = 1
CONTRACT = 2
TWO_CITIES = 3
AMOUNT_GUESSING = 4

# The label shown for each rule in the report.
RULE_LABELS = {
    PASSPORT: "Совершение операции при просроченном или заблокированном паспорте",
    CONTRACT: "Совершение операции при недействующем договоре",
    TWO_CITIES: "Совершение операций в разных городах в течение одного часа",
    AMOUNT_GUESSING: "Попытка подбора суммы",
}

# Placeholders the nightly report uses for an adjacent transaction's missing text and timestamps.
NO_DATA = "нет данных"
MIN_TIMESTAMP = datetime(1900, 1, 1)
MAX_TIMESTAMP = datetime(5999, 12, 31)

# Time windows for the two sequence rules. Both limits are exclusive.
CITY_CHANGE_WINDOW = timedelta(hours=1)
AMOUNT_GUESSING_WINDOW = timedelta(minutes=20)


def rule_label(rule_no: Column) -> Column:
    return F.element_at(F.lit(list(RULE_LABELS.values())), rule_no)


def first_matching_rule(conditions: Mapping[int, Column]) -> Column:
    """Return the lowest rule number whose condition is true, or null if none match."""
    return F.coalesce(
        *(F.when(conditions[rule_no], rule_no) for rule_no in sorted(conditions))
    )


def is_passport_invalid(blacklisted: Column, as_of: Column) -> Column:
    """Check whether the cardholder's passport is blacklisted, or expired before ``as_of``."""
    return blacklisted | (F.col("passport_valid_to") < as_of)


def is_contract_expired(as_of: Column) -> Column:
    """Check whether the account's contract expired before ``as_of``."""
    return F.col("valid_to") < as_of


def document_rules_at_transaction_time() -> dict[int, Column]:
    """Return the passport and contract rules, evaluated as of the transaction time."""
    transaction_time = F.col("trans_date")
    return {
        PASSPORT: is_passport_invalid(
            F.col("listed_since") <= transaction_time, transaction_time
        ),
        CONTRACT: is_contract_expired(transaction_time),
    }


def is_rapid_city_change(
    city: Column, other_city: Column, gap: Column, limit: timedelta = CITY_CHANGE_WINDOW
) -> Column:
    """Check whether two transactions are in different cities with a ``gap`` under ``limit``."""
    return (city != other_city) & (gap < interval_lit(limit))


def rejected_attempt(null_amount_as_zero: bool = False) -> Column:
    """Return a struct of id, timestamp and amount for a rejected transaction, otherwise null."""
    amount = F.col("amt")
    if null_amount_as_zero:
        amount = F.coalesce(amount, F.lit(0).cast("decimal(18,2)"))
    return F.when(
        is_rejected(), F.struct("trans_id", "trans_date", amount.alias("amt"))
    )


def previous_attempt_specs(
    null_amount_as_zero: bool = False,
) -> dict[str, tuple[Column, int]]:
    """Return lag specs for the two preceding transactions, as used by ``is_amount_guessing``."""
    attempt = rejected_attempt(null_amount_as_zero)
    return {"first": (attempt, -2), "second": (attempt, -1)}


def is_amount_guessing(limit: timedelta = AMOUNT_GUESSING_WINDOW) -> Column:
    """Check for a successful transaction after the rejected attempts ``first`` and ``second``.

    The three amounts must strictly decrease, and the sequence must span less than ``limit``.
    """
    return (
        is_successful()
        & (F.col("amt") < F.col("second.amt"))
        & (F.col("second.amt") < F.col("first.amt"))
        & (F.col("trans_date") - F.col("first.trans_date") < interval_lit(limit))
    )
