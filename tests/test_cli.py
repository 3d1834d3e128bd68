import pytest

from capshare.cli import main
from capshare.sources.tables import SALARY_ROWS
from tests.helpers import assert_rows, write_table
from tests.league import write_league

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_job(capsys):
    main(["list"])
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"salary_panel", "stream_crawl_health"} <= set(summaries)
    assert all(summary.endswith(".") for summary in summaries.values())


def test_build_accepts_season_range_and_input_override(spark, tmp_path):
    (tmp_path / "caps.csv").write_text('Year,Cap\n2017-18,"$50,000,000 "\n')
    options = ["--seasons", "2018-2018", "--cap-history", f"{tmp_path}/caps.csv"]
    main(["build", write_league(tmp_path / "data"), f"{tmp_path}/out", *options])
    panel_df = spark.read.csv(f"{tmp_path}/out/panel", header=True)
    assert_rows(
        panel_df.select("name", "year", "salary_prop"), [("bj_maric", "2018", "0.5")]
    )


@pytest.mark.parametrize(
    ("job", "n_rows"), [("cap_table", 3), ("minutes_floor_losses", 1)]
)
def test_run_writes_result(spark, tmp_path, job, n_rows):
    main(["run", job, write_league(tmp_path / "data"), f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out/{job}/result").count() == n_rows


def test_stream_processes_available_data_and_terminates(spark, tmp_path):
    write_table(
        tmp_path / "landing/salary_rows", SALARY_ROWS, [{"salary_text": "$5"}] * 2
    )
    cap_args = [
        "--cap-history",
        f"{write_league(tmp_path / 'data')}/cap_history.parquet",
    ]
    main(
        [
            "stream",
            "league-payroll",
            f"{tmp_path}/landing",
            f"{tmp_path}/out",
            *cap_args,
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/league_payroll/slot-0").first().payroll
        == 10
    )


def test_build_rejects_reversed_season_range():
    with pytest.raises(SystemExit):
        main(["build", "data", "out", "--seasons", "2020-2011"])
