"""Tests that each job with a SQL definition returns exactly the same rows as that SQL."""

import pytest

from nightledger.definitions import build_job_sql, find_definition_files
from nightledger.jobs import JOBS
from nightledger.operators.slices import MIN_SLICE_ROWS_CONF
from tests.support.tables import assert_matches_sql

JOBS_WITH_DEFINITIONS = [name for name in JOBS if name in find_definition_files()]
NIGHTLY_STEPS = [
    name
    for name in JOBS_WITH_DEFINITIONS
    if name.endswith("_load") or name.startswith("rule_")
]
SLICED_JOBS = [
    "amount_guessing_chains",
    "card_amount_outliers",
    "card_ownership_periods",
    "card_sequence_features",
    "card_velocity_features",
    "clients_history_repair",
    "fraud_report_as_of",
    "history_integrity_audit",
]


def assert_matches_definition(spark, job_name, data_dir):
    result_df = JOBS[job_name](spark, data_dir)
    return assert_matches_sql(
        result_df.drop("report_dt"), data_dir, build_job_sql(job_name)
    )


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_on_edge_case_data(spark, awkward, name):
    assert assert_matches_definition(spark, name, awkward) > 0


@pytest.mark.parametrize("name", SLICED_JOBS)
def test_job_matches_sql_when_many_keys_are_sliced(spark, configure, awkward, name):
    configure({MIN_SLICE_ROWS_CONF: "1"})
    assert assert_matches_definition(spark, name, awkward) > 0
