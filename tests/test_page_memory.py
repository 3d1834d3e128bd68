"""Check that page-parsing jobs keep Python worker memory bounded. The pages are synthetic."""

import sys

import pytest

from capshare.operators import html_tables
from capshare.operators.markup import read_page
from capshare.plans import listings, panel_upkeep, player_panel
from tests.helpers import assert_rows, get_final_plan
from tests.league import PAGES, make_listing_page, make_update, write_league

PAGES_PER_CORE = 800
ROWS_PER_PAGE = 25

# The cells of one page take about 150 Python memory blocks.
MAX_BLOCKS = 400 * 150


@pytest.fixture(scope="module")
def n_leagues(spark):
    return PAGES_PER_CORE * spark.sparkContext.defaultParallelism


@pytest.fixture(scope="module")
def many_pages(n_leagues, tmp_path_factory):
    """Write the test league with one correction, plus many leagues with no player statistics."""
    html = make_listing_page(
        *[(10 + i, f"Nobody {i}", "Owls", "$5") for i in range(ROWS_PER_PAGE)]
    )
    pages = [
        *PAGES,
        *({"league_id": 2 + league, "html": html} for league in range(n_leagues)),
    ]
    record = {"name": "Di Edge", "team": "VOLES", "minutes_played": 960}
    folder = tmp_path_factory.mktemp("many-pages")
    return write_league(folder, pages=pages, updates=[make_update(4, 2019, record)])


@pytest.fixture(autouse=True)
def little_memory(monkeypatch):
    """Fail any task whose worker accumulates more than MAX_BLOCKS memory blocks across pages."""
    baseline = {}

    def read_page_with_memory_limit(*args):
        blocks = sys.getallocatedblocks()
        if blocks - baseline.setdefault("blocks", blocks) > MAX_BLOCKS:
            raise MemoryError("the worker holds too many pages")
        return read_page(*args)

    monkeypatch.setattr(html_tables, "read_page", read_page_with_memory_limit)


def test_player_id_panel_uses_bounded_memory(spark, many_pages):
    panel_df = player_panel.player_id_panel(spark, many_pages, [2019])
    assert_rows(
        panel_df.select("player_id", "salary"), [(1, 5_000_000), (2, 10_186_900)]
    )


def test_season_refresh_uses_bounded_memory(spark, many_pages, tmp_path):
    panel_df = panel_upkeep.panel_season_refresh(
        spark, many_pages, str(tmp_path), [2018, 2019]
    )
    assert_rows(
        panel_df.select("name", "year", "refreshed"),
        [("bj_maric", 2018, False), ("bj_maric", 2019, True), ("di_edge", 2019, True)],
    )


def test_salary_table_uses_bounded_memory(spark, many_pages, n_leagues, tmp_path):
    salaries_df = listings.salary_table(spark, many_pages, str(tmp_path))
    assert (
        salaries_df.filter("league_id > 1 AND salary = 5").count()
        == n_leagues * ROWS_PER_PAGE
    )


def test_filter_on_page_content_does_not_reparse(spark, many_pages):
    audit_df = listings.page_quality_audit(spark, many_pages).filter("n_rows = 5")
    assert get_final_plan(audit_df).count("EvalPython") == 1
    assert_rows(audit_df.select("fetch_id"), [(3,)])
