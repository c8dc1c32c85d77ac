import pytest

from newsflow.llm import sparse_join as module
from newsflow.llm.sparse_join import sparse_join
from tests.support import collect_sorted_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows share one join key and some keys are null."""
    return spark.range(6000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id END AS key", "id"
    )


@pytest.fixture
def notes(spark):
    return spark.range(0, 9000, 50).selectExpr(
        "nullif(id, 50) AS key", "string(id) AS note"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("size", "spread_by"), [(0, None), (3, None), (180, None), (180, "id")]
)
def test_matches_standard_join(rows, notes, no_broadcasts, how, size, spread_by):
    lookup_df = notes.filter(f"int(note) < {50 * size}")
    actual_df = sparse_join(rows, lookup_df, "key", how, spread_by)
    expected_df = rows.join(lookup_df, "key", how)
    assert actual_df.columns == expected_df.columns and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(expected_df)


def test_prefilters_unmatched_rows_before_join(rows, notes, no_broadcasts, monkeypatch):
    row_counts, original_join = [], module.salted_join
    monkeypatch.setattr(
        module,
        "salted_join",
        lambda left_df, *args: row_counts.append(left_df.count())
        or original_join(left_df, *args),
    )
    assert sparse_join(rows, notes, "key", "left", "id").count() == 6000
    assert 0 <= row_counts[0] - rows.join(notes, "key").count() < 20
