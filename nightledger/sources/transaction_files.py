"""Parse transaction files: a header, then one ``;``-delimited record per line, with decimal commas.

The files have no quoting, and malformed lines must be kept with their line numbers, so they are
read as text. Spark's CSV reader would skip blank lines and parse dates and amounts too leniently.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.model import LINE_ORDER
from nightledger.operators.rows import union_all
from nightledger.storage.files import file_name, literal_path
from nightledger.storage.scratch import materialize

# File format: delimiter, field order, and timestamp and amount patterns.
SEPARATOR = ";"
FIELDS = (
    "trans_id",
    "trans_date",
    "amt",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
AMOUNT_PATTERN = r"\A(-?[0-9]{1,16}(,[0-9]{1,2})?)?\z"

_MALFORMED_COLUMNS = ("file_name", "line_no", "file_date", "reason", "line_text")


@dataclass(frozen=True)
class ClassifiedLines:
    """Valid and malformed lines, as returned by ``filter_well_formed`` and ``malformed``.

    A transaction's ``line_no`` is a sort key that preserves line order; it may not be numeric.
    """

    transactions: DataFrame
    malformed: DataFrame


def classify_lines(lines: DataFrame) -> ClassifiedLines:
    return ClassifiedLines(filter_well_formed(lines), malformed(lines))


def read_transactions(
    spark: SparkSession, paths_by_day: Mapping[date, Sequence[str]]
) -> ClassifiedLines:
    """Read and parse each day's files once. Only malformed lines keep their raw text and line number."""
    raw_lines = union_all(
        _read_text(spark, paths).withColumn("file_date", F.lit(day))
        for day, paths in paths_by_day.items()
    )
    # Headers can only be identified later, so parse every line as data with a placeholder line_no of 2.
    parsed = parse_lines(
        _with_monotonic_id(raw_lines).withColumn("line_no", F.lit(2))
    ).drop("line_no")
    malformed_text = F.when(F.isnotnull("reason"), F.col("line_text"))
    lines = materialize(parsed.withColumn("line_text", malformed_text), "lines")

    headers = lines.filter("split = 0").groupBy("path").min("serial").collect()
    data_lines = lines.filter(
        ~F.col("serial").isin([header_id for _, header_id in headers])
    )
    transactions = data_lines.filter(F.isnull("reason")).withColumns(
        {"file_name": file_name(F.col("path")), "line_no": F.struct("split", "serial")}
    )
    invalid = _with_line_numbers(
        data_lines.filter(F.isnotnull("reason")), _compute_split_offsets(lines)
    )
    return ClassifiedLines(
        transactions.select(*LINE_ORDER, *FIELDS), invalid.select(*_MALFORMED_COLUMNS)
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Eagerly read the files once and return each line's ``file_name``, ``line_no`` and ``line_text``."""
    lines = materialize(_with_monotonic_id(_read_text(spark, paths)), "lines")
    numbered = _with_line_numbers(
        lines, materialize(_compute_split_offsets(lines), "splits")
    )
    return numbered.select("file_name", "line_no", "line_text")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into transaction columns and add a ``reason`` column for validation failures.

    The reason is null for a well-formed line, and ``header`` for the first line of a file.
    """

    def get_field(name: str) -> Column:
        return F.get("fields", FIELDS.index(name))

    timestamp_text = F.when(
        get_field("trans_date").rlike(TIME_PATTERN), get_field("trans_date")
    )
    parsed_columns = {name: F.nullif(get_field(name), F.lit("")) for name in FIELDS} | {
        "trans_date": timestamp_text.try_cast("timestamp_ntz"),
        "amt": F.translate(get_field("amt"), ",", ".").try_cast("decimal(18,2)"),
    }
    reason = (
        F.when(F.col("line_no") <= 1, "header")
        .when(F.coalesce("line_text", F.lit("")) == "", "blank")
        .when(F.size("fields") != len(FIELDS), "field_count")
        .when(parsed_columns["trans_id"].isNull(), "missing_id")
        .when(parsed_columns["trans_date"].isNull(), "bad_date")
        .when(~get_field("amt").rlike(AMOUNT_PATTERN), "bad_amount")
    )
    # Wrap the split in a generator so it is evaluated once, not inlined into every downstream filter.
    tokenized = lines.withColumn(
        "fields", F.explode(F.array(F.split("line_text", SEPARATOR)))
    )
    return tokenized.withColumns(parsed_columns | {"reason": reason}).drop("fields")


def filter_well_formed(lines: DataFrame) -> DataFrame:
    """Return the valid transactions with their source file positions."""
    return parse_lines(lines).filter(F.isnull("reason")).drop("reason", "line_text")


def malformed(lines: DataFrame) -> DataFrame:
    """Return the invalid non-header lines, each with its first validation failure."""
    invalid = parse_lines(lines).filter(F.col("reason") != "header")
    return invalid.select(*_MALFORMED_COLUMNS)


def _read_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.text([literal_path(path) for path in paths]).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line_text"),
    )


def _with_monotonic_id(lines: DataFrame) -> DataFrame:
    return lines.withColumn("serial", F.monotonically_increasing_id())


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute the offset that converts ``serial`` to a line number for each input split.

    Large files are read in parallel splits. A line number is the position within the split plus
    the line counts of all preceding splits, which avoids sending a whole file through one task.
    """
    cumulative_window = Window.partitionBy("path").orderBy("split")
    offset = F.sum("lines").over(cumulative_window) - F.col("last_serial")
    return (
        lines.groupBy("path", "split")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "path",
            "split",
            file_name(F.col("path")).alias("file_name"),
            offset.alias("shift"),
        )
    )


def _with_line_numbers(lines: DataFrame, split_offsets: DataFrame) -> DataFrame:
    return lines.join(split_offsets, ["path", "split"]).withColumn(
        "line_no", F.expr("serial + shift")
    )
