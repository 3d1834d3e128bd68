import pytest

from capshare import runtime
from capshare.llm import documents as lookups
from capshare.llm.documents import semi_join_docs, select_keyed_texts, anti_join_docs
from tests.helpers import assert_rows
from tests.llm.corpus import make_documents_df, with_conflicting_columns

EDGE_CASE_ROWS = [
    (None, "no id"),
    (None, None),
    (1, None),
    (2, ""),
    *[(3, "twice")] * 2,
]
BASE_ROWS = EDGE_CASE_ROWS + [(i, f"text {i}") for i in range(10, 60)]
OTHER_ROWS = [
    (None, "other"),
    (3, "other"),
    *[(i, f"text {i}") for i in range(60, 1_000)],
]


@pytest.mark.parametrize(
    ("small", "n_cells"),
    [(True, 4), (False, 4), (False, 1)],
    ids=["few", "many", "flood"],
)
def test_semi_and_anti_joins_are_consistent_across_join_strategies(
    spark, monkeypatch, many_partitions, small, n_cells
):
    monkeypatch.setattr(runtime, "is_small", lambda *_: small)
    monkeypatch.setattr(lookups, "FILTER_CELLS", n_cells)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, BASE_ROWS + OTHER_ROWS)
    ).selectExpr("*", "1 AS cell", "2 AS bits")
    keys_df = select_keyed_texts(make_documents_df(spark, [*BASE_ROWS, (-1, "absent")]))
    for result_df, expected in (
        (semi_join_docs(docs_df, keys_df), BASE_ROWS),
        (anti_join_docs(docs_df, keys_df), OTHER_ROWS),
    ):
        assert result_df.dtypes == docs_df.dtypes
        assert_rows(result_df.select("doc_id", "text"), expected)


def test_bloom_filter_at_capacity_prunes_most_unmatched_rows_before_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "FILTER_CELLS", 64)
    keys_df = select_keyed_texts(
        make_documents_df(
            spark, [(i, "key") for i in range(64 * lookups.KEYS_PER_CELL)]
        )
    )
    candidates_df, _ = lookups._split_by_bloom_filter(
        make_documents_df(spark, OTHER_ROWS), keys_df
    )
    assert candidates_df.count() < len(OTHER_ROWS) / 4
