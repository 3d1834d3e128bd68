"""Test panels with romanised names or extra columns, and the full study. Players are fictional."""

import json
from dataclasses import replace

import numpy as np
from pyspark.sql.functions import expr, lit

from capshare.plans import panel_variants
from capshare.plans.modelling import CORE_PREDICTORS
from capshare.plans.panel import PanelInputs
from capshare.plans.panel_sql import SALARY_PANEL
from capshare.plans.profiling import SECTIONS
from capshare.plans.stints import load_feeds
from capshare.plans.study import raw_to_salary_predictions, run_study
from capshare.sources.csv_files import read_csv
from capshare.sources.season_files import write_season_records
from tests.helpers import assert_rows, run_sql
from tests.league import STINTS, make_listing_page, write_league


def make_landed_inputs(folder):
    feed_paths = {
        "advanced_stints": f"{folder}/advanced",
        "basic_stints": f"{folder}/basic",
    }
    return replace(PanelInputs.in_folder(folder), **feed_paths)


def test_cyrillic_name_joins_to_latin_listing(spark, tmp_path):
    stints = [STINTS[4], {**STINTS[4], "name": "Келдо Бруназиц", "points": 400}]
    listing_names = [
        "BJ Maric",
        "Keldo Brunazits, C",
        "Keldo Brunazic",
        "КЕЛДО БРУНАЗИЦ",
    ]
    page = make_listing_page(
        *[(rank, name, "T", rank) for rank, name in enumerate(listing_names, 1)]
    )
    input_dir = write_league(tmp_path, stints, [{"html": page}])
    panel_df = panel_variants.romanised_salary_panel(spark, input_dir)
    assert_rows(
        panel_df.select("name", "points", "salary", *panel_df.columns[-5:]),
        [
            ("bj_maric", 25, 1, "B.J. Marić*", 1, 1, 1, False),
            ("keldo_brunazits", 10, 2, "Келдо Бруназиц", 1, 1, 2, True),
            ("keldo_brunazits", 10, 4, "Келдо Бруназиц", 1, 1, 4, False),
        ],
    )


def test_panel_from_records_preserves_extra_listing_columns(spark, tmp_path):
    header = ("yrs", "RK", "YRS", "NAME", "", "SALARY", "YRS")
    wide_page = make_listing_page(
        ("a", 1, "b", "BJ Maric", "", "$5", " 3 "), header=header
    )
    pages = [
        {"html": wide_page},
        {"year": 2018, "html": make_listing_page((1, "BJ Maric", "T", "$4"))},
    ]
    input_dir = write_league(tmp_path, pages=pages)
    for feed_df, name in zip(load_feeds(spark, input_dir), ("advanced", "basic")):
        write_season_records(feed_df, f"{input_dir}/{name}")
    # Deliberately malformed JSON, in a season partition that must not be read.
    (tmp_path / "basic/year=2021/broken.json").write_text("{")

    inputs = make_landed_inputs(input_dir)
    output_dir = f"{tmp_path}/output"
    panel_df = panel_variants.build_panel_from_records(
        spark, inputs, [2018, 2019], output_dir
    )
    assert_rows(
        panel_df.select("year", "points", "extra_titles", "extra_cells"),
        [(2018, 24, [], []), (2019, 25, ["", "YRS", "yrs"], ["", " 3 ", "a"])],
    )
    exported_df = read_csv(spark, f"{output_dir}/panel").select("extra_cells")
    assert_rows(exported_df, [("[]",), ('[""," 3 ","a"]',)])


def test_new_measures_are_populated_only_for_seasons_that_have_them(spark, tmp_path):
    input_dir = write_league(tmp_path)
    new_measures = {"advanced": ("grit", "win_shares"), "basic": ("dunks", "points")}
    for feed_df, (name, (new_col, source_col)) in zip(
        load_feeds(spark, input_dir), new_measures.items()
    ):
        columns = {
            new_col: expr(f"if(year = 2019, {source_col} / 10, null)"),
            "coach_id": lit(5),
        }
        for batch_df in (
            feed_df.where("year < 2018"),
            feed_df.where("year >= 2018").withColumns(columns),
        ):
            batch_df.write.parquet(f"{input_dir}/{name}", "append", "year")

    inputs = make_landed_inputs(input_dir)
    output_dir = f"{tmp_path}/output"
    correlations_df = panel_variants.correlate_new_measures(
        spark, inputs, range(2011, 2021), output_dir
    )
    assert_rows(
        read_csv(spark, f"{output_dir}/panel").select("year", "grit", "dunks"),
        [(2017, None, None), (2018, 0, 0), (2019, 0.7, 2.5)],
    )
    assert correlations_df.count() == 45 * 45
    assert_rows(
        correlations_df.where("col_x = 'grit' AND col_y = 'salary'"),
        [("grit", "salary", 2, -1)],
    )


def test_study_predictions_match_least_squares_reference(spark, data_dir, tmp_path):
    panel = (
        run_sql(data_dir, SALARY_PANEL).to_pandas().dropna(subset=list(CORE_PREDICTORS))
    )
    train = panel[panel.year != 2020].dropna(subset="salary_prop")
    test = panel[panel.year == 2020]
    x_train, x_test = (
        pdf[list(CORE_PREDICTORS)].assign(one=1).to_numpy() for pdf in (train, test)
    )
    shares = x_test @ np.linalg.lstsq(x_train, train.salary_prop)[0]

    predictions_df = raw_to_salary_predictions(spark, data_dir, str(tmp_path))
    expected = zip(
        test.name.replace("", None), shares, shares * test.cap, [len(train)] * len(test)
    )
    assert_rows(predictions_df.drop("salary", "salary_prop"), expected)
    assert all((tmp_path / "profile" / section).is_dir() for section in SECTIONS)
    metrics = json.loads((tmp_path / "reports/salary_predictions.json").read_text())
    np.testing.assert_allclose(metrics["mae"], (shares - test.salary_prop).abs().mean())


def test_study_without_training_rows_returns_no_predictions(spark, tmp_path):
    stints = [{**STINTS[4], **dict.fromkeys(CORE_PREDICTORS, 1)}]
    inputs = PanelInputs.in_folder(write_league(tmp_path, stints))
    assert_rows(run_study(spark, inputs, [2019], 2019, f"{tmp_path}/output"), [])
