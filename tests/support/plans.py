"""Helpers for inspecting data movement in Spark physical plans."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def find_plan_nodes(df: DataFrame, node_type: str, *columns: str) -> list[str]:
    """Return ``node_type`` nodes whose input includes all ``columns``. All names are regex patterns."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    matches = re.findall(rf"\) {node_type}\n(Input .*)\n(.*)", plan.getvalue())
    return [
        f"{input_line}\n{arguments}"
        for input_line, arguments in matches
        if all(re.search(rf"\b({column})#", input_line) for column in columns)
    ]
