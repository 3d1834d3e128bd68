"""Tests for salary listing jobs, using synthetic pages and rows, some deliberately malformed."""

import json
from datetime import timedelta

import pytest

from capshare.plans import (
    identity,
    identity_sql,
    listings,
    listings_sql,
    salaries,
    salaries_sql,
)
from capshare.sources.tables import SALARY_PAGES, SALARY_ROWS
from tests.helpers import NOON, assert_matches_sql, assert_rows, write_table
from tests.league import STINTS, make_listing_page, write_league

LATER = NOON + timedelta(1)
LATEST = NOON + timedelta(2)

FETCHES = [
    {
        "page": 1,
        "html": make_listing_page(
            (1, "Old, C", "T", "$1"), (2, "A, C", "T", ""), pager="1 of 9"
        ),
    },
    {
        "page": 1,
        "fetched_at": LATER,
        "html": make_listing_page(
            (1, "A, Jr., C", "T", "$1,000"),
            ("RK", "NAME", "TEAM", "SALARY"),
            (2, ", C", "", " "),
            (3, "Short"),
            (4, "Long", "T", "$1", "+2"),
            (5, "Vague", "T", "$1.2M"),
            pager="1 of 5",
        ),
    },
    {"page": 1, "fetched_at": LATEST, "html": None},
    {"page": 2, "html": "<p>Too many requests"},
    {
        "page": 2,
        "html": make_listing_page(
            ("7", "B", " 06", "$9"), header=("SALARY", "NAME", "RK", "SALARY")
        ),
    },
    {"page": 3, "html": make_listing_page((7, "C"), header=("RK", "PLAYER"))},
    {"page": 4, "html": None},
    {"page": 6, "html": make_listing_page((8, "Beyond", "T", "$1"))},
    {
        "league_id": 2,
        "page": 2,
        "html": make_listing_page((1, "No First Page", "T", "$1")),
    },
    {"league_id": 3, "page": 1, "html": "<p>Too many requests"},
]


@pytest.fixture(scope="module")
def pages_dir(tmp_path_factory):
    return write_table(tmp_path_factory.mktemp("pages"), SALARY_PAGES, FETCHES)


def test_salary_table_parses_current_pages_and_reports_failures(
    spark, pages_dir, tmp_path
):
    assert_rows(
        listings.salary_table(spark, pages_dir, str(tmp_path)).drop(
            "league_id", "year"
        ),
        [(1, 1, "A", "T", 1000), (1, 3, "", "", None), (2, 1, "B", None, 9)],
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/salary_table/outcome=quarantined")
    assert_rows(
        quarantined_df.select("reason", "raw_cells"),
        [
            ("ragged_row", ["3", "Short"]),
            ("ragged_row", ["4", "Long", "T", "$1", "+2"]),
            ("unreadable_amount", ["5", "Vague", "T", "$1.2M"]),
            ("unusable_page", ["RK", "PLAYER"]),
            ("unusable_page", ["7", "C"]),
            ("unusable_page", None),
        ],
    )
    report = json.loads((tmp_path / "reports/salary_table.json").read_text())
    assert report == {"missing_pages": 2, "failed_pages": 1, "quarantined_rows": 6}


def test_listing_changes(spark, pages_dir):
    assert_rows(
        listings.listing_changes(spark, pages_dir),
        [
            (1, "Old", 0, "removed", 1, None),
            (1, "A", 0, "changed", None, 1000),
            (1, "", 0, "added", None, None),
        ],
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (listings.page_manifest, listings_sql.PAGE_MANIFEST),
        (listings.html_page_count, listings_sql.HTML_PAGE_COUNT),
        (listings.html_bind_header, listings_sql.HTML_BIND_HEADER),
        (listings.page_quality_audit, listings_sql.PAGE_QUALITY_AUDIT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql_on_edge_case_pages(spark, pages_dir, job, statement):
    assert_matches_sql(job(spark, pages_dir), pages_dir, statement)


RAW_ROWS = [
    dict(
        zip(("year", "rank_text", "name_text", "team_text", "salary_text"), cells),
        row_pos=pos,
    )
    for pos, cells in enumerate(
        [
            (2019, "RK", "NAME", "TEAM", "SALARY"),
            (2019, None, "BJ Maric, C", "Voles", "$30"),
            (2019, "2", "bj maric", "Grebes", "$30"),
            (2019, "3", "BJ Maric", None, "$30"),
            (2019, "4", "Di Egde", "Voles", "$30"),
            (2019, "5", None, "Voles", "$30"),
            (2019, "6", "", "Voles", "$999,999,999,999,999"),
            (2019, "7", "Cy Zero", "", None),
            (2019, "8", "Ed Unpaid", "Voles", "N/A"),
            (2018, "1", "B.J. Marić", "Voles", "$0"),
            (2016, "1", "BJ Maric", "Voles", "$5"),
        ]
    )
]


@pytest.fixture(scope="module")
def rows_dir(tmp_path_factory):
    same_name_stint = {"player_id": 6, "name": "Bj Maric", "team": "GREBES"}
    input_dir = write_league(
        tmp_path_factory.mktemp("rows"), [*STINTS, same_name_stint]
    )
    return write_table(input_dir, SALARY_ROWS, RAW_ROWS * 2)


def test_malformed_salary_is_quarantined_once_with_raw_cells(spark, rows_dir, tmp_path):
    assert salaries.clean_salary_rows(spark, rows_dir, str(tmp_path)).count() == 9
    quarantined_df = spark.read.parquet(f"{tmp_path}/salary_rows/outcome=quarantined")
    assert_rows(
        quarantined_df.select("raw_cells"), [(["8", "Ed Unpaid", "Voles", "N/A"],)]
    )


def test_rows_without_cap_are_retained_and_reported(spark, rows_dir, tmp_path):
    assert salaries.salary_cap_share(spark, rows_dir, str(tmp_path)).count() == 9
    report = json.loads((tmp_path / "reports/salary_cap_share.json").read_text())
    assert report == {"rows_without_cap": 1}


def test_gini_coefficient_matches_pairwise_definition(spark, rows_dir):
    amounts = [30] * 5 + [10**15 - 1]
    gini = sum(abs(a - b) for a in amounts for b in amounts) / (
        2 * len(amounts) * sum(amounts)
    )
    assert_rows(
        salaries.season_pay_inequality(spark, rows_dir),
        [
            (2019, 6, sum(amounts), gini, amounts[-1] / sum(amounts)),
            (2018, 1, 0, None, None),
            (2016, 1, 5, 0, 1),
        ],
    )


def test_same_name_players_are_disambiguated_by_team(spark, rows_dir):
    links_df = identity.link_salaries_to_player_ids(spark, rows_dir)
    links_df = links_df.filter("row_pos IN (1, 2, 3, 5, 7)")
    assert_rows(
        links_df.select("row_pos", "player_id", "basis", "n_candidates"),
        [
            (1, 2, "team", 2),
            (2, 6, "team", 2),
            (3, None, "ambiguous", 2),
            (5, None, "none", 0),
            (7, 3, "name", 1),
        ],
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (salaries.row_position, salaries_sql.ROW_POSITION),
        (salaries.team_payroll_concentration, salaries_sql.TEAM_PAYROLL_CONCENTRATION),
        (salaries.salary_changes, salaries_sql.SALARY_CHANGES),
        (identity.unmatched_names, identity_sql.UNMATCHED_NAMES),
        (identity.name_key_collisions, identity_sql.NAME_KEY_COLLISIONS),
        (identity.fuzzy_name_matches, identity_sql.FUZZY_NAME_MATCHES),
        (identity.player_identity_clusters, identity_sql.PLAYER_IDENTITY_CLUSTERS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql_on_edge_case_listing_rows(spark, rows_dir, job, statement):
    assert_matches_sql(job(spark, rows_dir), rows_dir, statement)


def test_romanised_keys_match_latin_name_keys(spark, data_dir):
    rows = identity.transliterated_name_key(spark, data_dir).collect()
    latin_keys = {row.name_key for row in rows if row.name_key.isascii()}
    assert all(
        row.ascii_key == row.name_key for row in rows if row.name_key in latin_keys
    )
    assert all(row.is_ascii and row.ascii_key.isascii() for row in rows)
    assert any(
        row.ascii_key in latin_keys for row in rows if row.name_key not in latin_keys
    )


def test_aliases_include_only_unambiguous_matches(spark, tmp_path):
    stint_names = [
        "Ann Lee-Fox",
        "Халзак Рескуки",
        "Bo Twin Jr.",
        "Bo Twin Sr.",
        "Cy Zero",
        " ",
        "Viv",
    ]
    listing_names = [
        " Ann  Lee Fox Jr.",
        "Halzak Reskuki",
        "Bo Twin",
        "Cy Zero",
        "Cy Zero II",
        "",
        "V",
    ]
    write_league(tmp_path, [{"name": name} for name in stint_names])
    write_table(
        tmp_path, SALARY_ROWS, [{"name_text": f"{name}, C"} for name in listing_names]
    )
    assert_rows(
        identity.name_aliases(spark, str(tmp_path)),
        [
            (2019, "ann_lee_fox", "_ann__lee_fox_jr", "ann_lee-fox"),
            (2019, "halzak_reskuki", "halzak_reskuki", "халзак_рескуки"),
        ],
    )


def test_aliases_exclude_conflicting_suffixes_and_collisions_with_matched_names(
    spark, tmp_path
):
    stint_names = ["Bo Twin Sr.", "Al Fox", "Al Fox II", "Ed Roe Jr."]
    listing_names = ["Bo Twin Jr.", "Al Fox", "Al  Fox", "Ed-Roe Jr"]
    write_league(tmp_path, [{"name": name} for name in stint_names])
    write_table(tmp_path, SALARY_ROWS, [{"name_text": name} for name in listing_names])
    aliases_df = identity.name_aliases(spark, str(tmp_path))
    assert_rows(aliases_df, [(2019, "ed_roe", "ed-roe_jr", "ed_roe_jr")])


def test_every_native_name_gets_an_ascii_key(spark, data_dir):
    rows = identity.native_name_keys(spark, data_dir).collect()
    assert any(not row.name.isascii() for row in rows)
    assert [row for row in rows if not (row.is_ascii and row.latin_key.isascii())] == []
