"""Compute chart data for profiling a panel before modelling.

The last season is held out for model evaluation and excluded from every chart. NaN and infinite
values are treated as missing throughout.
"""

from collections.abc import Callable, Sequence
from functools import partial
from math import isnan
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from capshare.functions.numeric import total
from capshare.operators.columns import nullify_non_finite, unpivot_finite, union_by_name
from capshare.operators.histograms import equal_width_histogram
from capshare.operators.moments import pairwise_correlations
from capshare.operators.quantiles import (
    box_plot_summary,
    exact_quantiles,
    with_fences,
    with_quantile_bins,
)
from capshare.runtime import create_inline_df, run_concurrently, new_scratch_path
from capshare.sources.csv_files import read_csv, write_csv
from capshare.sources.outputs import write_parquet
from capshare.sources.schemas import PANEL_NUMERIC_COLUMNS
from capshare.sources.tables import ARCHIVED_PANEL

HOLDOUT_SEASON = 2020
TARGET = "salary_prop"

HISTOGRAM_COLUMNS = (TARGET, "value_over_replacement_player", "win_shares")
HISTOGRAM_BINS = 30
SEASON_HISTOGRAM_BINS = 10

BINNED_PREDICTORS = (
    "player_efficiency_rating",
    "points",
    "assists",
    "turnover_percentage",
    "personal_fouls",
)


class Plot(NamedTuple):
    x: str
    y: str
    x_range: tuple[float, float] | None = None


PLOTS = {
    "vorp_share": Plot("value_over_replacement_player", TARGET),
    "win_shares_share": Plot("win_shares", TARGET),
    "win_shares_vorp": Plot("win_shares", "value_over_replacement_player"),
    "rating_share": Plot("player_efficiency_rating", TARGET, (0, 30)),
}


def training_rows(panel: DataFrame, holdout: int = HOLDOUT_SEASON) -> DataFrame:
    return panel.filter(~col("year").eqNullSafe(holdout))


def filter_holdout_rows(panel: DataFrame, holdout: int = HOLDOUT_SEASON) -> DataFrame:
    return panel.filter(col("year") == holdout)


def load_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_rows(ARCHIVED_PANEL.load(spark, data_dir))


def column_histograms(train: DataFrame) -> DataFrame:
    values = unpivot_finite(train, HISTOGRAM_COLUMNS)
    return equal_width_histogram(values, ["column_name"], "value", HISTOGRAM_BINS)


def season_histograms(train: DataFrame) -> DataFrame:
    return equal_width_histogram(train, ["year"], TARGET, SEASON_HISTOGRAM_BINS)


def season_medians(train: DataFrame) -> DataFrame:
    medians = exact_quantiles(train, ["year"], TARGET, [0.5])
    return (
        train.select("year")
        .distinct()
        .join(broadcast(medians), "year", "left")
        .selectExpr("year", "coalesce(n, 0) AS n", "quantiles[0] AS median_share")
    )


def correlation_cells(
    train: DataFrame, columns: Sequence[str] = PANEL_NUMERIC_COLUMNS
) -> DataFrame:
    counts, correlations = pairwise_correlations(train, columns)
    cells = [
        (
            x,
            y,
            counts[i, j],
            None if isnan(correlations[i, j]) else correlations[i, j],
            i > j,
        )
        for i, x in enumerate(columns)
        for j, y in enumerate(columns)
    ]
    schema = "col_x string, col_y string, n bigint, corr double, below_diagonal boolean"
    return create_inline_df(train.sparkSession, cells, schema)


def scatter_points(train: DataFrame) -> DataFrame:
    points = []
    for name, (x, y, x_range) in PLOTS.items():
        x_value = when(col(x).between(*x_range), col(x)) if x_range else col(x)
        points.append(
            struct(lit(name).alias("plot"), x_value.alias("x"), col(y).alias("y"))
        )
    return (
        nullify_non_finite(train)
        .select("row_id", "year", inline(array(*points)))
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .select("plot", "row_id", "year", "x", "y")
    )


def assign_predictor_quartiles(
    train: DataFrame, keep_columns: Sequence[str], output_dir: str | None
) -> DataFrame:
    """Return one row per training row and binned predictor, with its `value` and quartile.

    Predictors that cannot be binned are listed in `reports/quantile_bins.json` under `output_dir`.
    """
    values = unpivot_finite(train, BINNED_PREDICTORS, keep_columns, "predictor")
    output_dir = output_dir or new_scratch_path(train.sparkSession, "quartiles")
    return with_quantile_bins(values, ["predictor"], "value", report_dir=output_dir)


def quartile_boxes(train: DataFrame, output_dir: str | None = None) -> DataFrame:
    binned = assign_predictor_quartiles(train, [TARGET], output_dir)
    return box_plot_summary(binned, ["predictor", "bin"], TARGET, labels=["lo", "hi"])


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of cap share, value over replacement and win shares."""
    return column_histograms(load_training(spark, data_dir))


def facet_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 10-bin cap share histogram per training season, using that season's range."""
    return season_histograms(load_training(spark, data_dir))


def season_median_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median cap share for each training season."""
    return season_medians(load_training(spark, data_dir))


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every ordered pair of numeric columns, using rows where both are present."""
    return correlation_cells(load_training(spark, data_dir))


def facet_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points for four per-season scatter plots of advanced measures and cap share."""
    return scatter_points(load_training(spark, data_dir))


def quantile_bins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign every training row to its exact quartile for each of five predictors."""
    binned = assign_predictor_quartiles(
        load_training(spark, data_dir), ["row_id"], output_dir
    )
    return binned.select("row_id", "predictor", "value", "bin", "lo", "hi")


def target_by_quartile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute box-plot statistics of cap share within each quartile of five predictors."""
    return quartile_boxes(load_training(spark, data_dir), output_dir)


def box_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return players whose cap share is outside the Tukey fences for their predictor quartile."""
    keep_columns = ["row_id", "name", "year", TARGET]
    binned = assign_predictor_quartiles(
        load_training(spark, data_dir), keep_columns, output_dir
    )
    is_low = col(TARGET) < col("fence_lo")
    is_high = col(TARGET) > col("fence_hi")
    outliers = with_fences(binned, ["predictor", "bin"], TARGET).filter(
        is_low | is_high
    )
    return outliers.select(
        "predictor",
        "row_id",
        "bin",
        "name",
        "year",
        TARGET,
        when(is_low, "low").otherwise("high").alias("side"),
        when(is_low, col("fence_lo")).otherwise(col("fence_hi")).alias("fence"),
    )


def training_panel_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the panel to CSV, read it back, and exclude the holdout season."""
    path = f"{output_dir or new_scratch_path(spark, 'panel-export')}/panel"
    write_csv(ARCHIVED_PANEL.load(spark, data_dir), path)
    return training_rows(read_csv(spark, path, ARCHIVED_PANEL.schema))


class ReportSection(NamedTuple):
    """A report table's builder and the column summed as its control total for reconciliation."""

    build: Callable[[DataFrame], DataFrame]
    control_column: str


SECTIONS = {
    "histogram": ReportSection(column_histograms, "n"),
    "facet_histogram": ReportSection(season_histograms, "n"),
    "season_median_share": ReportSection(season_medians, "median_share"),
    "corr_matrix": ReportSection(correlation_cells, "corr"),
    "facet_points": ReportSection(scatter_points, "y"),
    "target_by_quartile": ReportSection(quartile_boxes, "median"),
}


def profile_panel(
    spark: SparkSession, csv_path: str, holdout: int, report_dir: str
) -> DataFrame:
    """Write each of `SECTIONS` to its own directory and return row counts and control totals.

    The CSV may be an archived panel or the output of `build_panel`. A `row_id` is generated for
    the latter.
    """
    schema = StructType(
        [ARCHIVED_PANEL.schema[name] for name in ("row_id", *PANEL_NUMERIC_COLUMNS)]
    )
    panel = read_csv(spark, csv_path, schema, optional=["row_id"])
    if "row_id" not in panel.columns:
        panel = panel.withColumn("row_id", monotonically_increasing_id())
    # Sections scan a few columns many times, so materialise as Parquet to parse the CSV only once.
    train = write_parquet(
        training_rows(panel, holdout), new_scratch_path(spark, "training-rows")
    )
    builders = {name: section.build for name, section in SECTIONS.items()}
    builders["target_by_quartile"] = partial(quartile_boxes, output_dir=report_dir)

    def write_section(name: str) -> DataFrame:
        section_df = write_parquet(builders[name](train), f"{report_dir}/{name}")
        return section_df.agg(
            lit(name).alias("section"),
            count("*").alias("n_rows"),
            total(SECTIONS[name].control_column).cast("double").alias("control_total"),
        )

    return union_by_name(
        run_concurrently(spark, *[partial(write_section, name) for name in SECTIONS])
    )


def panel_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the archived panel to CSV and write the full profile report from that export."""
    output_dir = output_dir or new_scratch_path(spark, "panel-profile")
    write_csv(ARCHIVED_PANEL.load(spark, data_dir), f"{output_dir}/panel")
    return profile_panel(
        spark, f"{output_dir}/panel", HOLDOUT_SEASON, f"{output_dir}/profile"
    )
