import pytest

from nightledger.operators.sequences import sequence_rows
from nightledger.operators.slices import MIN_SLICE_ROWS_CONF
from tests.support.tables import assert_same_rows, make_df


@pytest.mark.parametrize("slice_rows, crowd", [("1000000", 0), ("20", 0), ("20", 200)])
def test_sequence_rows_counts_occurrences_when_deduplicating(
    spark, configure, slice_rows, crowd
):
    configure({MIN_SLICE_ROWS_CONF: slice_rows})
    counts = {
        position: 1 + position % 3 + crowd * (position == 50) for position in range(150)
    }
    rows = [
        ("busy", position) for position, count in counts.items() for _ in range(count)
    ]
    sequenced = sequence_rows(
        make_df(spark, "owner string, place int", rows),
        ["owner"],
        ["place"],
        {"before": ("place", -1)},
        distinct=True,
        copies="copies",
    )
    assert_same_rows(
        sequenced.rows.select("place", "copies", "before"),
        [
            (position, count, position - 1 if position else None)
            for position, count in counts.items()
        ],
    )
