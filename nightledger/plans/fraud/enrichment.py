"""Enrich transactions with the attributes used by the fraud rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.rules import NO_DATA, MIN_TIMESTAMP, MAX_TIMESTAMP
from nightledger.functions.times import format_timestamp, timestamp_ntz_lit
from nightledger.functions.values import null_as_false
from nightledger.model import ACCOUNTS, CLIENTS, TERMINALS, TRANSACTION_ORDER
from nightledger.operators.lookups import lookup
from nightledger.operators.sequences import with_neighbours
from nightledger.plans import links
from nightledger.sources.tables import open_tables
from nightledger.storage.warehouse import publish_table


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to every version of its dimensions, matching the nightly report.

    Effective dates and deletion flags are ignored, so multiple versions and duplicate blacklist
    entries cause join fan-out.
    """
    tables = open_tables(spark, data_dir)
    cards = links.get_card_history(tables).selectExpr("card AS card_num", "account_num")
    accounts = tables[ACCOUNTS.history].select("account_num", "valid_to", "client")
    clients = tables[CLIENTS.history].selectExpr(
        "client_id AS client", "client_id", "passport_num", "passport_valid_to"
    )
    terminals = tables[TERMINALS.history].selectExpr(
        "terminal_id AS terminal", "terminal_city"
    )

    holders = lookup(lookup(cards, accounts, "account_num"), clients, "client")
    holders = lookup(holders, tables["fct_blacklist"], "passport_num")
    enriched = lookup(
        lookup(tables["fct_transactions"], terminals, "terminal"), holders, "card_num"
    )
    transaction_columns = ("trans_id", "trans_date", "card_num", "amt", "oper_result")
    client_columns = ("client_id", "passport_num", "passport_valid_to")
    return enriched.select(
        *transaction_columns,
        "account_num",
        "valid_to",
        *client_columns,
        "entry_dt",
        "terminal_city",
    )


def enrich_transactions_as_of(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish one row per transaction with its point-in-time account, client and city."""
    tables = open_tables(spark, data_dir)
    with_city = links.with_city_as_of(tables["fct_transactions"], tables)
    enriched = links.with_holder_as_of(with_city, tables).select(
        "trans_id",
        "trans_date",
        "card_num",
        "amt",
        "account_num",
        "valid_to",
        "client_id",
        "passport_num",
        "phone",
        F.col("city").alias("terminal_city"),
        null_as_false(F.col("listed_since") <= F.col("trans_date")).alias(
            "blacklisted"
        ),
    )
    return publish_table(enriched, "wide_transactions", warehouse_dir)


def card_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lead and lag features from the next and two previous transactions on the same card.

    Missing or null feature values default to the report's sentinel values.
    Transactions with a null card number form a single sequence.
    """
    tables = open_tables(spark, data_dir)
    transactions = tables["fct_transactions"]
    default_text = F.lit(NO_DATA)
    default_amount = F.lit(0).cast("decimal(18,2)")
    feature_specs = {
        "next_terminal_city": ("city", 1, default_text),
        "next_trans_date": ("trans_date", 1, timestamp_ntz_lit(MAX_TIMESTAMP)),
        "prev_trans_date": ("trans_date", -1, timestamp_ntz_lit(MIN_TIMESTAMP)),
        "prev_amt": ("amt", -1, default_amount),
        "prev_oper_result": ("oper_result", -1, default_text),
        "pre_existing_trans_date": ("trans_date", -2, timestamp_ntz_lit(MIN_TIMESTAMP)),
        "pre_existing_amt": ("amt", -2, default_amount),
        "pre_existing_result": ("oper_result", -2, default_text),
    }
    sequenced = with_neighbours(
        links.with_current_city(transactions, tables),
        ["card_num"],
        TRANSACTION_ORDER,
        {name: (column, offset) for name, (column, offset, _) in feature_specs.items()},
        outline=transactions,
    )
    return sequenced.select(
        "trans_id",
        "trans_date",
        "card_num",
        "amt",
        "oper_result",
        F.col("city").alias("terminal_city"),
        *(
            F.coalesce(name, default).alias(name)
            for name, (_, _, default) in feature_specs.items()
        ),
    ).withColumn("next_trans_date", format_timestamp(F.col("next_trans_date")))
