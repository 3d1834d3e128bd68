"""Trend statistics for the profile's charts, and approximate chart data for very large panels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    lit,
    map_from_arrays,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
    xxhash64,
)

from capshare.functions.numeric import safe_corr, has_multiple_values
from capshare.operators.collapse import sum_aggregates
from capshare.operators.columns import all_finite, unpivot_finite, union_by_name
from capshare.operators.ordering import (
    median_from_running_totals,
    with_running_totals,
    top_k_per_group,
    with_mean_ranks,
)
from capshare.operators.quantiles import box_plot_summary, bin_index
from capshare.operators.sketches import build_quantile_sketches, estimate_quantiles
from capshare.plans.profiling import TARGET, load_training, scatter_points
from capshare.runtime import broadcast_if_small
from capshare.sources.schemas import PANEL_NUMERIC_COLUMNS, PANEL_PREDICTORS
from capshare.sources.tables import ARCHIVED_PANEL

FACET = ["plot", "year"]
PERCENTILES = [1, 25, 50, 75, 99]
QUARTILES = [0.25, 0.5, 0.75]

# With more than 128 sketch groups in a task, Spark falls back to sort-based aggregation.
PREDICTORS_PER_SCAN = 20


def season_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regression line and Pearson and Spearman correlations per plot and season."""
    points = scatter_points(load_training(spark, data_dir)).drop("row_id")
    return (
        with_mean_ranks(points, FACET, ["x", "y"])
        .groupBy(*FACET)
        .agg(
            count("*").alias("n"),
            when(has_multiple_values("x"), regr_slope("y", "x")).alias("slope"),
            when(has_multiple_values("x"), regr_intercept("y", "x")).alias("intercept"),
            safe_corr("x", "y").alias("pearson"),
            safe_corr("x_rank", "y_rank").alias("spearman"),
        )
    )


def season_share_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of the cap share for each training season."""
    return box_plot_summary(load_training(spark, data_dir), ["year"], TARGET)


def season_share_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cap share's exact Kolmogorov-Smirnov distance and median change year on year."""
    shares = ARCHIVED_PANEL.load(spark, data_dir).filter(all_finite([TARGET]))
    # Emit each value twice: as its own season's sample and as the next season's baseline.
    samples = shares.selectExpr(
        TARGET, "stack(2, year, 1, 0, year + 1, 0, 1) AS (year, now, then)"
    )
    value_counts = samples.groupBy("year", TARGET).agg(*sum_aggregates(["now", "then"]))

    def ecdf(sample: str) -> Column:
        return try_divide(col(f"{sample}_before") + col(sample), col(f"{sample}_all"))

    return (
        with_running_totals(value_counts, ["year"], TARGET, ["now", "then"])
        .filter("now_all > 0 AND then_all > 0")
        .groupBy("year")
        .agg(
            F.sum("now").alias("n"),
            F.sum("then").alias("n_previous"),
            F.max(F.abs(ecdf("now") - ecdf("then"))).alias("distance"),
            (
                median_from_running_totals(TARGET, "now")
                - median_from_running_totals(TARGET, "then")
            ).alias("median_change"),
        )
    )


def approx_season_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the `PERCENTILES` of every numeric column per season in a single pass."""
    columns = [name for name in PANEL_NUMERIC_COLUMNS if name != "year"]
    sketches = build_quantile_sketches(
        load_training(spark, data_dir), ["year"], columns
    )
    estimates = estimate_quantiles([percentile / 100 for percentile in PERCENTILES])
    by_percentile = explode(map_from_arrays(lit(PERCENTILES), estimates))
    return sketches.select(
        "year", "column_name", "n", by_percentile.alias("percentile", "estimate")
    ).select("year", "column_name", "percentile", "n", "estimate")


def approx_target_by_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cap share quartiles within the approximate quartile bins of every predictor."""
    train_df = load_training(spark, data_dir).filter(all_finite([TARGET]))
    edges = broadcast_if_small(
        build_quantile_sketches(train_df, [], PANEL_PREDICTORS).select(
            col("column_name").alias("predictor"),
            estimate_quantiles(QUARTILES).alias("edges"),
        )
    )

    def build_bin_sketches(predictors: tuple[str, ...]) -> DataFrame:
        values = unpivot_finite(train_df, predictors, [TARGET], "predictor").join(
            edges, "predictor"
        )
        inner_edges = [get("edges", i) for i in range(len(QUARTILES))]
        binned_df = values.withColumn("bin", bin_index("value", inner_edges))
        return build_quantile_sketches(binned_df, ["predictor", "bin"], [TARGET])

    box_stats = union_by_name(
        build_bin_sketches(PANEL_PREDICTORS[start : start + PREDICTORS_PER_SCAN])
        for start in range(0, len(PANEL_PREDICTORS), PREDICTORS_PER_SCAN)
    ).withColumn("box", estimate_quantiles(QUARTILES))
    return box_stats.join(edges, "predictor").selectExpr(
        "predictor",
        "bin",
        "get(edges, bin) AS hi",
        "n",
        "box[0] q1",
        "box[1] median",
        "box[2] q3",
    )


def scatter_sample(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Return a deterministic, hash-based uniform sample of up to `size` points per facet."""
    points = scatter_points(load_training(spark, data_dir))
    counts = points.groupBy(*FACET).agg(count("*").alias("n_points"))
    # Prefilter on the hash so that only likely candidates are sorted. The expected number of
    # candidates is 4 * size + 100, so the probability of having too few is below 1e-30.
    sample_key = xxhash64("plot", "row_id") / 2.0**64 + 0.5
    candidates = points.join(broadcast_if_small(counts), FACET).filter(
        sample_key * col("n_points") <= 4 * size + 100
    )
    return top_k_per_group(candidates, FACET, [sample_key, "row_id"], size).select(
        *points.columns, "n_points"
    )
