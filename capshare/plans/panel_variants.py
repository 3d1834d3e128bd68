"""Panel variants that retain data the base panel drops: non-Latin names and extra columns."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from capshare.functions.names import name_key
from capshare.functions.numeric import quoted
from capshare.functions.transliteration import latin_key
from capshare.operators.columns import numeric_columns
from capshare.plans.listings import EXTRA_COLUMNS
from capshare.plans.panel import PanelInputs, PanelConfig, build_panel, write_panel
from capshare.plans.profiling import HOLDOUT_SEASON, correlation_cells, training_rows
from capshare.plans.stints import (
    collapse_advanced,
    collapse_basic,
    combine_feeds,
    join_aggregated_feeds,
)
from capshare.runtime import run_concurrently, new_scratch_path
from capshare.sources.csv_files import read_csv
from capshare.sources.schemas import PANEL
from capshare.sources.season_files import get_columns_by_season, read_season_records
from capshare.sources.tables import (
    ADVANCED_STINTS,
    BASIC_STINTS,
    PANEL_SEASONS,
    Table,
    filter_seasons,
)


def romanised_salary_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Collection[int] = PANEL_SEASONS,
) -> DataFrame:
    """Build the panel with romanised join keys, so Cyrillic names match their Latin listings.

    Each row includes lineage columns for both sides of the join, and is flagged as `recovered`
    if it is missing from the base panel.
    """
    recovered = (name_key("stats_name") != name_key("listed_name")).alias("recovered")
    config = PanelConfig(
        latin_key, ["stats_name", "league_id", "page", "row_pos", recovered]
    )
    output_dir = output_dir or new_scratch_path(spark, "romanised-panel")
    return build_panel(
        spark, PanelInputs.in_folder(data_dir), seasons, output_dir, config
    )


def build_panel_from_records(
    spark: SparkSession, inputs: PanelInputs, seasons: Collection[int], output_dir: str
) -> DataFrame:
    """Build the panel like `build_panel`, from JSON feeds stored in one directory per season.

    Extra listing columns are preserved in the `extra_titles` and `extra_cells` arrays.
    """
    advanced = read_season_records(
        spark, inputs.advanced_stints, ADVANCED_STINTS.schema, seasons
    )
    basic = read_season_records(
        spark, inputs.basic_stints, BASIC_STINTS.schema, seasons
    )
    config = PanelConfig(further=EXTRA_COLUMNS, listing_extras=True)
    return write_panel(
        combine_feeds(advanced, basic, seasons), inputs, seasons, output_dir, config
    )


def _aggregate_evolving_feed(
    spark: SparkSession,
    table: Table,
    path: str,
    seasons: Collection[int],
    collapse: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate all numeric non-ID columns. New columns are null in seasons that lack them."""
    stints = filter_seasons(table.read(spark, path, keep_extra=True), seasons)
    new_columns = [
        name for name in numeric_columns(stints) if name not in table.schema.names
    ]
    aggregated = collapse(
        stints.drop(*[name for name in new_columns if name.split("_")[-1] == "id"])
    )
    season_columns = get_columns_by_season(spark, path, seasons)
    for name in set(new_columns) & set(aggregated.columns):
        has_column = col("year").isin(
            [year for year in season_columns if name in season_columns[year]]
        )
        aggregated = aggregated.withColumn(name, when(has_column, col(quoted(name))))
    return aggregated


def build_panel_with_new_measures(
    spark: SparkSession, inputs: PanelInputs, seasons: Collection[int], output_dir: str
) -> DataFrame:
    """Build the panel like `build_panel`, from per-season Parquet feeds with evolving schemas.

    New numeric columns become minutes-weighted means in the advanced feed and rates in the basic
    feed. Both are appended after the standard panel columns.
    """
    advanced, basic = run_concurrently(
        spark,
        lambda: _aggregate_evolving_feed(
            spark, ADVANCED_STINTS, inputs.advanced_stints, seasons, collapse_advanced
        ),
        lambda: _aggregate_evolving_feed(
            spark, BASIC_STINTS, inputs.basic_stints, seasons, collapse_basic
        ),
    )
    stats = join_aggregated_feeds(advanced, basic)
    new_columns = [quoted(name) for name in stats.columns if name not in PANEL.names]
    return write_panel(
        stats, inputs, seasons, output_dir, PanelConfig(further=new_columns)
    )


def correlate_new_measures(
    spark: SparkSession,
    inputs: PanelInputs,
    seasons: Collection[int],
    output_dir: str,
    holdout: int = HOLDOUT_SEASON,
) -> DataFrame:
    """Write the panel with new measures, then correlate all numeric columns of its training rows."""
    schema = build_panel_with_new_measures(spark, inputs, seasons, output_dir).schema
    train = training_rows(read_csv(spark, f"{output_dir}/panel", schema), holdout)
    return correlation_cells(train, numeric_columns(train)).drop("below_diagonal")
