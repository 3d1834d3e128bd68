"""Update a stored panel incrementally: refresh corrected seasons and backfill missing ones.

No panel row depends on another season, so each season partition can be rebuilt independently.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct, lit
from pyspark.sql.types import StructType

from capshare.functions.numeric import total
from capshare.plans.caps import read_caps
from capshare.plans.listings import extract_salaries
from capshare.plans.panel import PanelInputs, assemble_panel
from capshare.plans.stints import combine_feeds
from capshare.plans.updates import apply_updates, ingest_updates, outdated_seasons
from capshare.runtime import create_inline_df, run_concurrently, new_scratch_path
from capshare.sources import files
from capshare.sources.schemas import PANEL
from capshare.sources.season_table import SeasonTable
from capshare.sources.tables import (
    ADVANCED_STINTS,
    BASIC_STINTS,
    PANEL_SEASONS,
    SALARY_PAGES,
    STINT_UPDATES,
    filter_seasons,
)

REFRESHABLE_PANEL = StructType(list(PANEL)).add("refreshed", "boolean")
SEASONS_PER_STEP = 5


def build_panel_rows(
    spark: SparkSession,
    inputs: PanelInputs,
    seasons: Collection[int],
    valid_updates: DataFrame | None = None,
) -> DataFrame:
    """Build the panel rows for `seasons`, applying any `valid_updates` to the basic feed."""
    basic = BASIC_STINTS.read(spark, inputs.basic_stints)
    if valid_updates is not None:
        basic = apply_updates(basic, valid_updates)
    return assemble_panel(
        combine_feeds(
            ADVANCED_STINTS.read(spark, inputs.advanced_stints), basic, seasons
        ),
        extract_salaries(SALARY_PAGES.read(spark, inputs.salary_pages), seasons),
        read_caps(spark, inputs.cap_history),
    )


def refresh_panel(
    table: SeasonTable,
    inputs: PanelInputs,
    valid_updates: DataFrame,
    seasons: Collection[int],
) -> list[int]:
    """Rebuild any of `seasons` updated since the last refresh, and return the rebuilt seasons."""
    with outdated_seasons(
        table, filter_seasons(valid_updates, seasons)
    ) as stale_seasons:
        if stale_seasons:
            rows = build_panel_rows(table.spark, inputs, stale_seasons, valid_updates)
            table.replace(rows.withColumn("refreshed", lit(True)), stale_seasons)
    return stale_seasons


def panel_season_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Collection[int] = PANEL_SEASONS,
) -> DataFrame:
    """Apply stint updates to the stored panel and return it; `refreshed` flags rebuilt seasons."""
    output_dir = output_dir or new_scratch_path(spark, "refreshed-panel")
    inputs = PanelInputs.in_folder(data_dir)
    table = SeasonTable(spark, f"{output_dir}/panel_by_season", REFRESHABLE_PANEL)

    def build_initial_panel() -> DataFrame:
        return build_panel_rows(spark, inputs, seasons).withColumn(
            "refreshed", lit(False)
        )

    _, updates = run_concurrently(
        spark,
        lambda: table.create_if_absent(build_initial_panel),
        lambda: ingest_updates(
            STINT_UPDATES.load(spark, data_dir), f"{output_dir}/stint_updates"
        ),
    )
    refresh_panel(table, inputs, updates.accepted, seasons)
    return table.read()


def get_completed_seasons(spark: SparkSession, location: str) -> dict[int, int]:
    """Map each completed season to the number of the backfill run that wrote it."""
    marker_names = files.glob_basenames(spark, f"{location}/completed/*.json")
    markers = (
        files.read_json(spark, f"{location}/completed/{name}") for name in marker_names
    )
    return {marker["year"]: marker["run"] for marker in markers if marker}


def backfill_panel(
    spark: SparkSession,
    inputs: PanelInputs,
    seasons: Collection[int],
    location: str,
    seasons_per_step: int = SEASONS_PER_STEP,
    stop_after: int | None = None,
) -> None:
    """Backfill the seasons not yet marked complete at `location`, earliest first.

    A season's completion marker is written only after its data files, and any partial output from
    an interrupted run is overwritten. If `stop_after` is set, later seasons are skipped.
    """
    table = SeasonTable(spark, location, PANEL)
    completed = get_completed_seasons(spark, location)
    run_number = max(completed.values(), default=0) + 1
    pending = [
        year
        for year in sorted(seasons)
        if year not in completed and (stop_after is None or year <= stop_after)
    ]
    for start in range(0, len(pending), seasons_per_step):
        batch = pending[start : start + seasons_per_step]
        table.replace(build_panel_rows(spark, inputs, batch), batch)
        for year in batch:
            files.write_json(
                spark,
                f"{location}/completed/{year}.json",
                {"year": year, "run": run_number},
            )


def summarize_backfill(
    spark: SparkSession, location: str, seasons: Sequence[int]
) -> DataFrame:
    """Return counts, salary metrics and the backfill run per season, including empty seasons."""
    completed = get_completed_seasons(spark, location)
    runs = create_inline_df(
        spark,
        [(year, completed.get(year)) for year in seasons],
        "year int, written_by_run int",
    )
    stored = filter_seasons(SeasonTable(spark, location, PANEL).read(), completed)
    season_metrics = stored.groupBy("year").agg(
        count("*").alias("n_rows"),
        count_distinct("name").alias("n_names"),
        total("salary").alias("total_salary"),
        avg("salary_prop").alias("mean_share"),
    )
    return season_metrics.join(runs, "year", "right").fillna(
        0, ["n_rows", "n_names", "total_salary"]
    )
