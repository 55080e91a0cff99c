"""What the sources hold that the watermark load would get wrong or never see."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.times import timestamp_ntz_lit
from nightledger.functions.values import (
    is_distinct_from,
    entity_columns,
    null_as_false,
    matching_labels,
)
from nightledger.model import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    SOURCE_ENTITIES,
    TERMINALS,
    Entity,
)
from nightledger.operators.lookups import lookup
from nightledger.operators.rows import scalar, union_all
from nightledger.operators.versions import current_versions, is_live
from nightledger.plans.ingest.blacklist import latest_list
from nightledger.sources.operational import ExportedSource
from nightledger.sources.tables import Tables, open_tables, get_watermark
from nightledger.storage.warehouse import publish_table

# Passport format: a four-digit series, a space and a six-digit number.
PASSPORT_PATTERN = r"\A[0-9]{4} [0-9]{6}\z"


def source_validation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store findings for source rows that would load incorrectly or bypass the fraud rules."""
    source = ExportedSource(open_tables(spark, data_dir))

    def validate(entity: Entity, df: DataFrame, **extra_checks: Column) -> DataFrame:
        checks = {
            "undated": F.isnull("change_ts"),
            "updated_before_created": F.col("update_dt") < F.col("create_dt"),
            **extra_checks,
        }
        problem = F.explode(matching_labels(checks)).alias("problem")
        return df.select(*entity_columns(entity), problem)

    def validate_with_parent(
        entity: Entity, foreign_key: str, parent: Entity
    ) -> DataFrame:
        parent_keys = (
            source.keys(parent)
            .distinct()
            .toDF(foreign_key)
            .withColumn("owned", F.lit(True))
        )
        df = lookup(source.rows(entity), parent_keys, foreign_key)
        return validate(entity, df, no_owner=F.isnull("owned"))

    clients = source.rows(CLIENTS)
    shared_passports = clients.groupBy("passport_num").count().filter("count > 1")
    client_findings = validate(
        CLIENTS,
        lookup(clients, shared_passports, "passport_num"),
        bad_passport=~null_as_false(F.col("passport_num").rlike(PASSPORT_PATTERN)),
        shared_passport=F.isnotnull("count"),
    )
    findings = [
        client_findings,
        validate_with_parent(ACCOUNTS, "client", CLIENTS),
        validate_with_parent(CARDS, "account_num", ACCOUNTS),
    ]
    return publish_table(union_all(findings), "source_findings", warehouse_dir)


def source_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that the next load will detect as ``new``, ``deleted`` or ``returned``."""
    tables = open_tables(spark, data_dir)
    source = ExportedSource(tables)
    sheets = tables["terminal_sheets"]
    next_sheet = sheets.filter(
        F.col("file_date") == F.lit(scalar(sheets, F.min("file_date")))
    )
    source_keys = {entity: source.keys(entity) for entity in SOURCE_ENTITIES}
    source_keys[TERMINALS] = next_sheet.filter(F.isnotnull(TERMINALS.key))

    # Union the source keys with the history rows; a null "live" marks a source row.
    combined_keys = union_all(
        df.select(*entity_columns(entity), live.alias("live"))
        for entity, keys in source_keys.items()
        for df, live in ((tables[entity.history], is_live()), (keys, F.lit(None)))
    )
    change_kind = (
        F.when(F.expr("history_rows = 0"), "new")
        .when(F.expr("NOT present AND live_rows > 0"), "deleted")
        .when(F.expr("present AND live_rows = 0"), "returned")
    )
    return (
        combined_keys.groupBy("entity", "entity_key")
        .agg(
            F.bool_or(F.isnull("live")).alias("present"),
            F.count("live").alias("history_rows"),
            F.count_if("live").alias("live_rows"),
        )
        .select(
            "entity",
            "entity_key",
            change_kind.alias("change_kind"),
            "history_rows",
            "live_rows",
        )
        .filter(F.isnotnull("change_kind"))
    )


def find_missed_changes(
    tables: Tables, history: DataFrame, entity: Entity
) -> DataFrame:
    """Return non-pending source rows that differ from their key's current version (``stored``)."""
    is_pending = F.col("change_ts") > timestamp_ntz_lit(
        get_watermark(tables, entity.name)
    )
    non_pending = ExportedSource(tables).rows(entity).filter(~null_as_false(is_pending))
    values = F.struct(*entity.attributes)
    stored = current_versions(history, entity).select(
        entity.key, values.alias("stored")
    )
    return non_pending.join(stored, entity.key, "left").filter(
        is_distinct_from(values, F.col("stored"))
    )


def source_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows that are considered loaded but are missing or stale in the history."""
    tables = open_tables(spark, data_dir)

    def reconcile(entity: Entity) -> DataFrame:
        mismatches = {
            name: is_distinct_from(F.col(name), F.col(f"stored.{name}"))
            for name in entity.attributes
        }
        is_stored = F.isnotnull("stored")
        return find_missed_changes(tables, tables[entity.history], entity).select(
            *entity_columns(entity),
            F.when(is_stored, "stale").otherwise("missing").alias("finding"),
            "change_ts",
            F.when(is_stored, F.array_join(matching_labels(mismatches), ",")).alias(
                "differing"
            ),
        )

    return union_all(map(reconcile, SOURCE_ENTITIES))


def blacklist_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest blacklist with the stored one.

    A passport is ``pending`` if the next load will add it, ``missed`` if no load ever will, and
    ``lifted`` if it is stored but no longer listed. ``holders`` counts the affected clients.
    """
    tables = open_tables(spark, data_dir)
    watermark = get_watermark(tables, "blacklist")
    blacklists = {
        True: latest_list(tables["blacklist_sheets"]),
        False: tables["fct_blacklist"],
    }
    entries = union_all(
        df.select("passport_num", "entry_dt", F.lit(is_listed).alias("listed"))
        for is_listed, df in blacklists.items()
    )
    finding = (
        F.when(~F.bool_or("listed"), "lifted")
        .when(
            F.bool_and("listed") & (F.max("entry_dt") > timestamp_ntz_lit(watermark)),
            "pending",
        )
        .when(F.bool_and("listed"), "missed")
    )
    findings = (
        entries.groupBy("passport_num")
        .agg(finding.alias("finding"), F.min("entry_dt").alias("entry_dt"))
        .dropna(subset=["passport_num", "finding"])
    )
    clients = current_versions(tables[CLIENTS.history], CLIENTS)
    holder_counts = clients.groupBy("passport_num").agg(F.count("*").alias("holders"))
    return findings.join(holder_counts, "passport_num", "left").fillna({"holders": 0})
