"""Joins that enrich a transaction with its card, account, client, blacklist entry and city.

The card, account and client history tables are joined first, as they are small compared with the
transactions. The transactions then need only one join for the holder and one for the city.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.model import ACCOUNTS, CARDS, CLIENTS, TERMINALS
from nightledger.operators.lookups import lookup
from nightledger.operators.sequences import SequencedRows
from nightledger.operators.versions import (
    current_versions,
    lookup_as_of,
    join_timelines,
    build_timeline,
)
from nightledger.sources.tables import Tables


def get_card_transactions(tables: Tables) -> DataFrame:
    """Return the stored transactions with a non-null card number."""
    return tables["fct_transactions"].filter(F.isnotnull("card_num"))


def get_card_history(tables: Tables) -> DataFrame:
    """Return the card history with ``card``, the number right-trimmed to match transactions."""
    return tables[CARDS.history].withColumn("card", F.rtrim("card_num"))


def with_blacklist_date(df: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add ``listed_since``: when the row's passport was first blacklisted, null if never."""
    first_entry_dates = blacklist.groupBy("passport_num").agg(
        F.min("entry_dt").alias("listed_since")
    )
    return lookup(df, first_entry_dates, "passport_num")


def get_current_accounts(tables: Tables) -> DataFrame:
    """Return each active card with the current version of its account."""
    cards = current_versions(get_card_history(tables), CARDS, key="card")
    accounts = current_versions(tables[ACCOUNTS.history], ACCOUNTS)
    return lookup(cards.withColumnRenamed("card", "card_num"), accounts, "account_num")


def get_current_holders(tables: Tables) -> DataFrame:
    """Return each active card with the current versions of its account and client."""
    clients = current_versions(tables[CLIENTS.history], CLIENTS)
    return lookup(
        get_current_accounts(tables), _with_client_join_key(clients), "client"
    )


def get_current_cities(tables: Tables) -> DataFrame:
    """Return each active ``terminal`` with the ``city`` of its current version."""
    terminals = current_versions(tables[TERMINALS.history], TERMINALS)
    return terminals.selectExpr("terminal_id AS terminal", "terminal_city AS city")


def build_account_timeline(tables: Tables) -> DataFrame:
    """Build each card's account timeline. ``issued`` is true while the card has a version."""
    history = get_card_history(tables).withColumn("issued", F.lit(True))
    cards = build_timeline(history, CARDS, ["issued", "account_num"], key="card")
    accounts = build_timeline(tables[ACCOUNTS.history], ACCOUNTS, ACCOUNTS.attributes)
    return join_timelines(
        cards.withColumnRenamed("card", "card_num"), accounts, "account_num"
    )


def build_holder_timeline(tables: Tables) -> DataFrame:
    """Build each card's account and client timeline for periods with a non-null account number."""
    history = _with_client_join_key(tables[CLIENTS.history])
    clients = build_timeline(
        history, CLIENTS, [CLIENTS.key, *CLIENTS.attributes], key="client"
    )
    accounts = build_account_timeline(tables).filter(F.isnotnull("account_num"))
    return join_timelines(accounts, clients, "client")


def with_current_city(transactions: DataFrame, tables: Tables) -> DataFrame:
    """Add the terminal's current ``city``."""
    return lookup(transactions, get_current_cities(tables), "terminal")


def with_city_as_of(transactions: DataFrame, tables: Tables) -> DataFrame:
    """Add the terminal's ``city`` as of the transaction time."""
    cities = build_timeline(tables[TERMINALS.history], TERMINALS, ["terminal_city"])
    cities = cities.withColumnsRenamed(
        {"terminal_id": "terminal", "terminal_city": "city"}
    )
    return lookup_as_of(transactions, cities, "terminal", "trans_date")


def with_holder_as_of(
    transactions: DataFrame | SequencedRows, tables: Tables
) -> DataFrame:
    """Add the account and client as of the transaction time, with the client's blacklist date."""
    holders = with_blacklist_date(
        build_holder_timeline(tables), tables["fct_blacklist"]
    )
    return lookup_as_of(transactions, holders, "card_num", "trans_date")


def _with_client_join_key(clients: DataFrame) -> DataFrame:
    """Add the ``client`` join key used by accounts, so ``client_id`` is null when unmatched."""
    return clients.withColumn("client", F.col(CLIENTS.key))
