"""Build, profile and model a panel of player statistics and salaries."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from capshare.catalog import get_jobs
from capshare.plans.caps import read_caps
from capshare.plans.panel import PanelInputs, build_panel
from capshare.plans.panel_upkeep import (
    SEASONS_PER_STEP,
    backfill_panel,
    summarize_backfill,
)
from capshare.plans.panel_variants import (
    build_panel_from_records,
    build_panel_with_new_measures,
)
from capshare.plans.profiling import HOLDOUT_SEASON, profile_panel
from capshare.plans.study import run_study
from capshare.session import build_session
from capshare.sources.tables import PANEL_SEASONS
from capshare.streaming import feeds, listings, scoring

FEED_LAYOUTS = {
    "tables": build_panel,
    "season-json": build_panel_from_records,
    "season-parquet": build_panel_with_new_measures,
}
STREAMS = {
    "season-stats": feeds.SeasonStatsStream,
    "distinct-stints": feeds.DistinctStintsStream,
    "stint-corrections": feeds.StintCorrectionsStream,
    "feed-pairing": feeds.FeedPairingStream,
    "salary-table": listings.SalaryTableStream,
    "league-payroll": listings.LeaguePayrollStream,
    "crawl-health": listings.CrawlHealthStream,
    "salary-scoring": scoring.SalaryScoringStream,
}


def season_range(text: str) -> range:
    """Parse an inclusive range such as '2011-2020', or a single year."""
    first, _, last = text.partition("-")
    seasons = range(int(first), int(last or first) + 1)
    if not seasons:
        raise ValueError(text)
    return seasons


def _resolve_panel_inputs(args: argparse.Namespace) -> PanelInputs:
    overrides = {
        field.name: path
        for field in fields(PanelInputs)
        if (path := vars(args)[field.name])
    }
    return replace(PanelInputs.in_folder(args.data_dir), **overrides)


def _build_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the panel and write it as CSV, with its quarantined rows and reports."""
    FEED_LAYOUTS[args.feeds](
        spark, _resolve_panel_inputs(args), args.seasons, args.output_dir
    )


def _study_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the panel, profile it, fit the salary model and predict the held-out season."""
    run_study(
        spark, _resolve_panel_inputs(args), args.seasons, args.holdout, args.output_dir
    )


def _backfill_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the panel by season, resuming where an earlier run stopped."""
    inputs = _resolve_panel_inputs(args)
    backfill_panel(
        spark, inputs, args.seasons, args.output_dir, args.step, args.stop_after
    )
    summarize_backfill(spark, args.output_dir, args.seasons).orderBy("year").show(
        len(args.seasons)
    )


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile a panel CSV and write the data for each chart."""
    profile_panel(spark, args.panel_csv, args.holdout, args.report_dir).show(
        truncate=False
    )


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job on a data directory and write the result as Parquet to OUTPUT_DIR/JOB/result."""
    job = get_jobs()[args.job]
    job_dir = f"{args.output_dir}/{args.job}"
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = job(
        spark, args.data_dir, **({"output_dir": job_dir} if accepts_output_dir else {})
    )
    result_df.write.parquet(f"{job_dir}/result", "overwrite")


def _stream_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table from Parquet files arriving in LANDING_DIR/<table name>."""
    stream_kwargs = {}
    if "cap_history" in args:
        stream_kwargs["caps"] = read_caps(spark, args.cap_history)
    if "model" in args:
        stream_kwargs["model_path"] = args.model
    job = STREAMS[args.name](spark, args.landing_dir, args.output_dir, **stream_kwargs)
    job.start(args.interval).awaitTermination()


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="capshare", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that `run` accepts.")

    def add_command(name: str, action) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(action), description=_get_doc_summary(action)
        )
        subparser.set_defaults(action=action)
        return subparser

    build_parser = add_command("build", _build_command)
    backfill_parser = add_command("backfill", _backfill_command)
    study_parser = add_command("study", _study_command)
    for panel_parser in (build_parser, backfill_parser, study_parser):
        panel_parser.add_argument("data_dir")
        panel_parser.add_argument("output_dir")
        panel_parser.add_argument(
            "--seasons", type=season_range, default=PANEL_SEASONS, metavar="A-B"
        )
        for field in fields(PanelInputs):
            option = "--" + field.name.replace("_", "-")
            panel_parser.add_argument(
                option, metavar="PATH", help="if it lies outside the data folder"
            )
    build_parser.add_argument(
        "--feeds", choices=FEED_LAYOUTS, default="tables", help="their layout"
    )
    backfill_parser.add_argument(
        "--step", type=int, default=SEASONS_PER_STEP, help="seasons per write"
    )
    backfill_parser.add_argument("--stop-after", type=int, metavar="SEASON")

    profile_parser = add_command("profile", _profile)
    profile_parser.add_argument("panel_csv")
    profile_parser.add_argument("report_dir")
    for holdout_parser in (profile_parser, study_parser):
        holdout_parser.add_argument(
            "--holdout", type=int, default=HOLDOUT_SEASON, metavar="SEASON"
        )

    run_parser = add_command("run", _run_command)
    run_parser.add_argument("job", choices=get_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument("output_dir")

    stream_subparsers = add_command("stream", _stream_command).add_subparsers(
        dest="name", required=True
    )
    stream_parsers = {
        name: stream_subparsers.add_parser(name, help=_get_doc_summary(cls))
        for name, cls in STREAMS.items()
    }
    for stream_parser in stream_parsers.values():
        stream_parser.add_argument("landing_dir")
        stream_parser.add_argument("output_dir")
        stream_parser.add_argument(
            "--interval", help="like '1 minute'; without it, stop once caught up"
        )
    stream_parsers["league-payroll"].add_argument(
        "--cap-history", required=True, metavar="PATH"
    )
    stream_parsers["salary-scoring"].add_argument(
        "--model", required=True, metavar="PATH"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in get_jobs().items():
            print(f"{name:29} {_get_doc_summary(job)}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("capshare").setLevel(logging.INFO)
    args.action(build_session(args.master), args)
