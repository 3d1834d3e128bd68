import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from capshare.operators.columns import MissingColumnError
from capshare.plans import panel_sql, panel_upkeep
from capshare.plans.caps import cap_table
from capshare.plans.panel import PanelInputs, build_panel, salary_panel
from capshare.plans.profiling import profile_panel
from capshare.sources.csv_files import read_csv
from capshare.sources.schemas import PANEL
from capshare.sources.season_table import SeasonTable
from capshare.sources.tables import ADVANCED_STINTS, BASIC_STINTS
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    write_table,
)
from tests.league import STINTS, make_update, write_league

COMPARED_COLUMNS = ("name", "year", "points", "salary", "cap", "salary_prop")
EXPECTED = [
    ("bj_maric", 2017, 20, 9_000_000, None, None),
    ("bj_maric", 2018, 24, 25_000_000, 100_000_000, 0.25),
    ("bj_maric", 2019, 25, 10_186_900, 101_869_000, 0.1),
]


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def test_panel_build_report_overwrite_and_profile(spark, tmp_path):
    input_dir = write_league(tmp_path / "data")
    output_dir = tmp_path / "output"
    panel_df = salary_panel(spark, input_dir, str(output_dir))
    assert_rows(panel_df.select(*COMPARED_COLUMNS), EXPECTED)
    assert "Join" not in get_executed_plan(panel_df)
    assert_rows(
        read_csv(spark, f"{output_dir}/panel", PANEL).select(*COMPARED_COLUMNS),
        EXPECTED,
    )

    reports = {
        path.stem: json.loads(path.read_text())
        for path in output_dir.glob("reports/*.json")
    }
    season_counts = {
        season.pop("year"): list(season.values())
        for season in reports["panel"]["seasons"]
    }
    assert season_counts[2019] == [5, 3, 3, 0, 1, 1]
    assert season_counts[2017] == [1, 1, 1, 1, 1, 2]
    assert season_counts[2011] == [0, 0, 0, 0, 0, 4]
    assert reports["season_stats"]["nulls_per_column"]["points"] == 1
    assert_rows(
        spark.read.parquet(f"{output_dir}/cap_lines/outcome=quarantined").select(
            "cap_text", "reason"
        ),
        [("not set", "unreadable_cap"), ("$3 ", "unreadable_season")],
    )

    salary_panel(spark, input_dir, str(output_dir), seasons=[2018])
    assert_rows(
        read_csv(spark, f"{output_dir}/panel", PANEL).select(*COMPARED_COLUMNS),
        EXPECTED[1:2],
    )
    sections_df = profile_panel(
        spark, f"{output_dir}/panel", 2020, f"{output_dir}/profile"
    )
    assert_rows(
        sections_df.filter("section = 'season_median_share'").drop("section"),
        [(1, 0.25)],
    )


def test_missing_input_column_raises(spark, tmp_path):
    write_table(write_league(tmp_path), ADVANCED_STINTS, STINTS, name="basic_stints")
    with pytest.raises(MissingColumnError, match="basic_stints.*points"):
        salary_panel(spark, str(tmp_path))


@pytest.mark.parametrize("column", ["points", "name", "year", "positions", "landed_at"])
def test_column_missing_from_one_of_several_files_raises(spark, tmp_path, column):
    feed_dir = tmp_path / "a feed"
    for part in ("first", "second", "third"):
        write_table(feed_dir, BASIC_STINTS, [*STINTS, {"points": 1 - 2**63}], name=part)
    assert BASIC_STINTS.read(spark, str(feed_dir)).count() == 3 * len(STINTS) + 3

    second_file = feed_dir / "second.parquet"
    pq.write_table(pq.read_table(second_file).drop_columns(column), second_file)
    inputs = replace(
        PanelInputs.in_folder(write_league(tmp_path)), basic_stints=str(feed_dir)
    )
    with pytest.raises(MissingColumnError, match=f"second.parquet lacks.*{column}"):
        build_panel(spark, inputs, [2019], f"{tmp_path}/output")


def test_cap_table_reads_history_from_csv(spark, tmp_path):
    lines = [
        "Year,Cap,Cap_2015",
        '1999-00,"$1,000 ","$2,000 "',
        "",
        "2001,,",
        '1999-00,"$3,000 ",',
    ]
    (tmp_path / "caps.csv").write_bytes("\r\n".join(lines).encode())
    caps_df = cap_table(spark, str(tmp_path), history_path=f"{tmp_path}/caps.csv")
    assert_rows(caps_df, [(2000, 3000), (2019, 101_869_000), (2020, 109_140_000)])


def test_refresh_overwrites_only_corrected_season_partitions(spark, tmp_path):
    input_dir = write_league(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    assert_rows(
        panel_upkeep.panel_season_refresh(spark, input_dir, output_dir).select(
            *COMPARED_COLUMNS
        ),
        EXPECTED,
    )
    mtimes_before = get_parquet_mtimes(
        f"{output_dir}/panel_by_season/seasons/year=2017"
    )

    corrections = [
        make_update(
            2, 2018, {"name": "B.J. Marić*", "team": "VOLES", "minutes_played": 500}
        ),
        make_update(
            4,
            2019,
            {"name": "Di Edge", "team": "VOLES", "minutes_played": 960, "points": 20},
        ),
        make_update(
            2, 2017, {"name": "B.J. Marić*", "team": "VOLES", "minutes_played": "0"}
        ),
    ]
    write_league(input_dir, updates=corrections)
    mtimes_per_run = []
    for _ in range(2):
        refreshed_df = panel_upkeep.panel_season_refresh(spark, input_dir, output_dir)
        mtimes_per_run.append(get_parquet_mtimes(f"{output_dir}/panel_by_season"))
        assert_rows(
            refreshed_df.select("name", "year", "refreshed"),
            [
                ("bj_maric", 2017, False),
                ("bj_maric", 2019, True),
                ("di_edge", 2019, True),
            ],
        )
    assert_matches_sql(refreshed_df, input_dir, panel_sql.REFRESHED_PANEL)
    assert mtimes_per_run[0] == mtimes_per_run[1]
    assert mtimes_before and mtimes_before == get_parquet_mtimes(
        f"{output_dir}/panel_by_season/seasons/year=2017"
    )


def test_backfill_resumes_after_crash(spark, tmp_path, monkeypatch):
    inputs = PanelInputs.in_folder(write_league(tmp_path / "data"))
    location = f"{tmp_path}/panel"
    seasons = range(2016, 2020)
    original_replace = SeasonTable.replace

    def crash_while_writing_2018(table, df, batch_seasons):
        original_replace(
            table, df.union(df) if 2018 in batch_seasons else df, batch_seasons
        )
        if 2018 in batch_seasons:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SeasonTable, "replace", crash_while_writing_2018)
        panel_upkeep.backfill_panel(
            spark, inputs, seasons, location, seasons_per_step=2
        )
    mtimes_before = get_parquet_mtimes(f"{location}/seasons/year=2017")

    panel_upkeep.backfill_panel(spark, inputs, seasons, location, seasons_per_step=2)

    assert mtimes_before and mtimes_before == get_parquet_mtimes(
        f"{location}/seasons/year=2017"
    )
    assert_rows(
        SeasonTable(spark, location, PANEL).read().select(*COMPARED_COLUMNS), EXPECTED
    )
    assert_rows(
        panel_upkeep.summarize_backfill(spark, location, seasons),
        [
            (2016, 0, 0, 0, None, 1),
            (2017, 1, 1, 9_000_000, None, 1),
            (2018, 1, 1, 25_000_000, 0.25, 2),
            (2019, 1, 1, 10_186_900, 0.1, 2),
        ],
    )
