"""Check reports on the synthetic league against manually calculated results."""

from capshare.plans import feed_checks, listing_checks, player_panel, stints
from capshare.sources.tables import BASIC_STINTS, SALARY_ROWS
from tests.helpers import assert_rows, write_table
from tests.league import PAGES, STINTS, make_listing_page, write_league


def test_feed_reconciliation(spark, tmp_path):
    ana, _, maric, *_, cy, di, ed, _ = STINTS
    write_league(tmp_path, [*STINTS[:3], cy, di])
    input_dir = write_table(
        tmp_path, BASIC_STINTS, [ana, {**maric, "minutes_played": 1199}, di, ed]
    )
    assert_rows(
        feed_checks.feed_reconciliation(spark, input_dir),
        [
            ("Ána O'Dell", 2019, "row_count", 2, 1, 800, 600),
            ("B.J. Marić*", 2017, "minutes", 1, 1, 1200, 1199),
            ("Cy Zero", 2019, "advanced_only", 1, 0, 0, 0),
            ("Ed Unpaid", 2019, "basic_only", 0, 1, 0, 960),
        ],
    )


def test_player_id_panel_keeps_traded_players_and_separates_same_name_players(
    spark, tmp_path
):
    same_name_stint = {
        **STINTS[4],
        "player_id": 9,
        "team": "GREBES",
        "minutes_played": 960,
    }
    extra_html = make_listing_page(
        (1, "BJ Maric", "Grebes", "$70"), (2, "BJ Maric", "Grebes", "$80")
    )
    pages = [*PAGES, {"page": 2, "html": extra_html}]
    input_dir = write_league(tmp_path, [*STINTS, STINTS[0], same_name_stint], pages)
    panel_df = player_panel.player_id_panel(spark, input_dir, [2019])
    assert_rows(
        panel_df.select(
            "player_id", "minutes_played_total", "points", "n_listings", "salary"
        ),
        [(1, 800, 21, 1, 5_000_000), (2, 1920, 25, 1, 10_186_900), (9, 960, 50, 2, 80)],
    )


def test_players_are_marked_removed_only_when_listing_is_complete(spark, tmp_path):
    def make_first_page(pager):
        return make_listing_page(
            (1, "Same", "T", "$1"), (2, "Raised", "T", "$3"), pager=pager
        )

    pages = [{"league_id": 1, "html": make_first_page("1 of 1")}]
    pages += [
        {"league_id": league, "html": make_first_page("1 of 2")} for league in (2, 3, 4)
    ]
    pages += [
        {"league_id": 3, "page": 2},
        {"league_id": 4, "page": 2, "html": "<p>Try later"},
    ]
    preseason = [(league, name) for league in (1, 2, 3, 4) for name in ("Same", "Gone")]
    preseason += [(1, "Raised"), (5, "Gone")]
    rows = [
        {"league_id": league, "name_text": name, "salary_text": "$1"}
        for league, name in preseason
    ]
    input_dir = write_table(write_league(tmp_path, pages=pages), SALARY_ROWS, rows)
    assert_rows(
        listing_checks.listing_edition_changes(spark, input_dir).drop("year"),
        [
            (1, "gone", "removed", 1, None),
            (1, "raised", "changed", 1, 3),
            *[(league, "gone", "unknown", 1, None) for league in (2, 3, 4, 5)],
            *[(league, "raised", "added", None, 3) for league in (2, 3, 4)],
        ],
    )


def test_salary_value_counts_sorts_by_descending_frequency(spark, tmp_path):
    amounts = ["$9", "$7", "7", " $7 ", "$3", "--", "", None]
    rows = [{"salary_text": text} for text in amounts] + [
        {"row_pos": 0, "salary_text": "$9"}
    ]
    counts_df = listing_checks.salary_value_counts(
        spark, write_table(tmp_path, SALARY_ROWS, rows)
    )
    assert counts_df.collect() == [(7, 3), (3, 1), (9, 1)]


def test_ordered_head_sorts_by_season_and_raw_name(spark, tmp_path):
    head_df = stints.ordered_head(spark, write_league(tmp_path))
    assert_rows(
        head_df.select("pos", "name_key", "year", "points"),
        [
            (0, "bj_maric", 2017, 20),
            (1, "bj_maric", 2018, 24),
            (2, "bj_maric", 2019, 25),
            (3, "cy_zero", 2019, None),
            (4, "di_edge", 2019, 12),
        ],
    )
