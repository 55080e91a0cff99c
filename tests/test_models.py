from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightledger.definitions import build_job_sql
from nightledger.model import SCHEMAS
from nightledger.plans.models import reject_probability
from nightledger.plans.models.anomalies import transaction_anomaly_scores
from nightledger.plans.models.segments import card_behaviour_segments
from nightledger.sources.tables import open_tables
from nightledger.sources.transaction_files import filter_well_formed
from tests.support.tables import assert_same_rows, at, load_duckdb, write_tables

CARD_FEATURES_SQL = """
    SELECT card_num, avg(ln(1 + abs(coalesce(amt, 0)::DOUBLE))),
        count(*) FILTER (oper_type = 'WITHDRAW') / count(*),
        count(*) FILTER (oper_type = 'DEPOSIT') / count(*),
        count(*) FILTER (hour(trans_date) < 6) / count(*),
        count(*) FILTER (oper_result = 'REJECT') / count(*)
    FROM (SELECT DISTINCT * FROM fct_transactions WHERE card_num IS NOT NULL)
    GROUP BY card_num
    HAVING count(*) >= 5
"""


def test_reject_model_generalises_to_held_out_lines(spark, medium_bank, warehouse_dir):
    scored_df = reject_probability.reject_probability_model(
        spark, medium_bank, warehouse_dir
    )
    lines_df = filter_well_formed(open_tables(spark, medium_bank)["transaction_lines"])
    joined_df = lines_df.join(scored_df, ["file_name", "line_no"])
    predictions = joined_df.select("oper_result", "p_reject").collect()
    assert len(predictions) == lines_df.count() == scored_df.count()

    reject_scores, success_scores = (
        np.array(
            [probability for label, probability in predictions if label == target_label]
        )
        for target_label in ("REJECT", "SUCCESS")
    )
    auc = (np.sign(reject_scores[:, None] - success_scores).mean() + 1) / 2
    log_loss = -np.log(np.concatenate([reject_scores, 1 - success_scores])).mean()
    model_tables = open_tables(spark, warehouse_dir)
    metrics = model_tables[reject_probability.METRICS_TABLE].first()
    assert auc >= 0.75 and log_loss < metrics.base_log_loss
    assert (metrics.area_under_roc, metrics.log_loss) == pytest.approx(
        (auc, log_loss), abs=0.005
    )

    masked_label_scores_df = reject_probability.score(
        model_tables, lines_df.withColumn("oper_result", F.lit("REJECT"))
    )
    assert_same_rows(masked_label_scores_df.select(*scored_df.columns), scored_df)


def test_every_scored_line_has_a_valid_probability(spark, awkward):
    rows = reject_probability.reject_probability_model(spark, awkward).collect()
    assert rows and all(0 < row.p_reject < 1 for row in rows)


@pytest.mark.parametrize("name", ["small_bank", "medium_bank"])
def test_segments_are_compact_and_converged(spark, request, name):
    data_dir = request.getfixturevalue(name)
    rows = card_behaviour_segments(spark, data_dir).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        load_duckdb(data_dir).sql(CARD_FEATURES_SQL).fetchall(),
    )

    points, segments = np.array([row[1:-1] for row in rows]), np.array(
        [row[-1] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize("amounts", [[], [7, 7], [1] * 60 + [2, 3, 4, 10**9]])
def test_segment_count_matches_distinct_feature_vectors(spark, tmp_path, amounts):
    transactions = [
        (
            str(n),
            at("2025-03-01 12:00"),
            f"K{card}",
            "PAYMENT",
            Decimal(amount),
            "SUCCESS",
            "T",
        )
        for card, amount in enumerate(amounts)
        for n in range(5)
    ]
    data_dir = write_tables(tmp_path, {"fct_transactions": transactions})
    rows = card_behaviour_segments(spark, data_dir).collect()
    assert len(rows) == len(amounts)
    assert {row.segment for row in rows} == set(range(len(set(amounts))))


def test_injected_anomalies_rank_high_and_flagged_transactions_are_excluded(
    spark, small_bank, tmp_path
):
    db = load_duckdb(small_bank)
    rule_results_sql = f"({build_job_sql('judged_transactions')})"
    unflagged_cards_sql = f"""
        SELECT card_num, mode(terminal) FROM {rule_results_sql} WHERE client_id IS NOT NULL
        GROUP BY card_num HAVING count(rule_no) = 0 AND count(*) > 15 ORDER BY card_num LIMIT 3
    """
    # Synthetic anomalies: very large night-time withdrawals on cards with otherwise modest amounts.
    night_timestamp = at("2025-03-10 03:00")
    anomalies = [
        (
            f"odd {n}",
            night_timestamp,
            card,
            "WITHDRAW",
            Decimal(600_000 * 2**n),
            "SUCCESS",
            terminal,
        )
        for n, (card, terminal) in enumerate(db.sql(unflagged_cards_sql).fetchall())
    ]
    tables = {name: db.sql(f"FROM {name}").fetchall() for name in SCHEMAS}
    data_dir = write_tables(
        tmp_path, tables | {"fct_transactions": tables["fct_transactions"] + anomalies}
    )

    ranked = (
        transaction_anomaly_scores(spark, data_dir).orderBy(F.desc("score")).collect()
    )
    scores = [row.score for row in ranked]
    assert [row.rank_no for row in ranked] == [
        scores.index(score) + 1 for score in scores
    ]
    assert {"odd 0", "odd 1", "odd 2"} <= {row.trans_id for row in ranked[:30]}
    unflagged_transactions_sql = (
        f"SELECT trans_id, trans_date FROM {rule_results_sql} WHERE rule_no IS NULL"
    )
    assert_same_rows(
        [row[1:3] for row in ranked],
        load_duckdb(data_dir).sql(unflagged_transactions_sql).fetchall(),
    )
