"""Predict a player's share of the salary cap from season statistics.

Models are trained on every season except the holdout season. A row is valid for a linear model
when its label and all of the model's predictors are finite.
"""

from collections.abc import Iterator, Sequence
from math import inf

import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    var_pop,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from capshare.functions.numeric import finite_or_null
from capshare.models.effects import fit_period_effects
from capshare.models.forest import fit_forest, predict
from capshare.models.linear import LinearModel, has_unique_fit, fit_least_squares
from capshare.models.median import fit_least_absolute_error
from capshare.operators.columns import all_finite
from capshare.operators.moments import Moments, collect_moments, aggregate_product_sums
from capshare.operators.neighbours import nearest_neighbours
from capshare.operators.ordering import top_k_per_group
from capshare.operators.quantiles import exact_quantiles
from capshare.plans.profiling import (
    HOLDOUT_SEASON,
    TARGET,
    filter_holdout_rows,
    load_training,
    training_rows,
)
from capshare.runtime import collect_small, create_inline_df, new_scratch_path
from capshare.sources.outputs import log, report, write_with_metrics
from capshare.sources.schemas import PANEL_PREDICTORS
from capshare.sources.tables import ARCHIVED_PANEL

# Statistics that profiling shows to be correlated with salary.
CORE_PREDICTORS = (
    "value_over_replacement_player",
    "win_shares",
    "player_efficiency_rating",
    "points",
    "assists",
    "personal_fouls",
)
CORE_COLUMNS = (*CORE_PREDICTORS, TARGET)

# All statistics except turnover percentage, which profiling shows to be uncorrelated with salary.
WIDE_PREDICTORS = tuple(
    name for name in PANEL_PREDICTORS if name != "turnover_percentage"
)


def compute_season_moments(
    panel: DataFrame, predictors: Sequence[str]
) -> dict[int, Moments]:
    """Compute the moments of the predictors and the label for each season with valid rows."""
    return collect_moments(panel, [*predictors, TARGET], "year")


def compute_training_moments(
    panel: DataFrame, predictors: Sequence[str], holdout: int = HOLDOUT_SEASON
) -> Moments:
    season_moments = compute_season_moments(training_rows(panel, holdout), predictors)
    return Moments.combine(season_moments.values(), len(predictors) + 1)


def fit_salary_model(panel: DataFrame) -> LinearModel:
    """Fit the common (all-league) model: least squares on the core predictors."""
    return fit_least_squares(compute_training_moments(panel, CORE_PREDICTORS))


def rmse(error: Column) -> Column:
    return sqrt(avg(error * error))


def write_predictions(
    rows: DataFrame, output_dir: str, name: str, *extra_metrics: Column
) -> DataFrame:
    """Write holdout predictions and report error metrics computed in the same pass."""
    error = col("predicted_prop") - col(TARGET)
    stored, metrics = write_with_metrics(
        rows,
        f"{output_dir}/{name}",
        count(error).alias("n"),
        rmse(error).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        (1 - try_divide(avg(error * error), var_pop(TARGET))).alias("r_squared"),
        *extra_metrics,
    )
    report(rows.sparkSession, output_dir, name, metrics)
    return stored


def fit_and_predict(
    panel: DataFrame,
    keep_columns: Sequence[str],
    output_dir: str,
    holdout: int = HOLDOUT_SEASON,
) -> tuple[DataFrame, int]:
    """Fit and save the common model, then reload it to score the holdout season.

    Returns the predictions, with `keep_columns` first, and the number of training rows.
    """
    spark = panel.sparkSession
    path = f"{output_dir}/salary_model.json"
    moments = compute_training_moments(panel, CORE_PREDICTORS, holdout)
    fit_least_squares(moments).save(spark, path, CORE_PREDICTORS)

    model, predictors = LinearModel.load(spark, path)
    predicted_share = model.prediction(predictors)
    holdout_df = filter_holdout_rows(panel, holdout).where(all_finite(predictors))
    predictions = holdout_df.select(
        *keep_columns,
        finite_or_null(TARGET).alias(TARGET),
        predicted_share.alias("predicted_prop"),
        (predicted_share * col("cap")).alias("predicted_salary"),
    )
    return predictions, moments.n


def salary_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the common model, then reload it to score the holdout season."""
    output_dir = output_dir or new_scratch_path(spark, "salary-regression")
    panel = ARCHIVED_PANEL.load(spark, data_dir)
    predictions, _ = fit_and_predict(panel, ["row_id", "name"], output_dir)
    return write_predictions(predictions, output_dir, "salary_regression")


def salary_prediction_intervals(
    spark: SparkSession, data_dir: str, coverage: float = 0.9
) -> DataFrame:
    """Compute a prediction interval for each holdout player's cap share at the given `coverage`.

    Intervals use residual quantiles from the latest training season, which is excluded from the
    fit for calibration. Stars' salaries vary more than reserves', so quantiles are computed
    separately for players predicted below and above the mean. `basis` is `half` when the player's
    own group is used, `pooled` when only both groups combined have enough rows to estimate a tail,
    and otherwise `feasible`, where the interval is [0, 1]. Bounds are clipped below at 0.
    """
    panel = ARCHIVED_PANEL.load(spark, data_dir)
    season_moments = compute_season_moments(training_rows(panel), CORE_PREDICTORS)
    calibration_year = max(season_moments, default=None)
    train_moments = (
        moments for year, moments in season_moments.items() if year != calibration_year
    )
    model = fit_least_squares(Moments.combine(train_moments, len(CORE_COLUMNS)))

    predicted_share = col("predicted_prop")
    scored = (
        panel.where(all_finite(CORE_PREDICTORS))
        .withColumns(
            {
                TARGET: finite_or_null(TARGET),
                "predicted_prop": model.prediction(CORE_PREDICTORS),
            }
        )
        .withColumns(
            {
                "above_mean": predicted_share > model.level,
                "residual": col(TARGET) - predicted_share,
            }
        )
    )
    tail_probs = [(1 - coverage) / 2, (1 + coverage) / 2]
    group_key = explode(array(col("above_mean").cast("string"), lit("both"))).alias(
        "half"
    )
    residuals = filter_holdout_rows(scored, calibration_year).select(
        group_key, "residual"
    )
    quantile_rows = collect_small(
        exact_quantiles(residuals, ["half"], "residual", tail_probs)
    )
    margins = {
        group: quantiles
        for group, n, quantiles in quantile_rows
        if n >= round(1 / tail_probs[0])
    }

    fallback = (
        ("pooled", *margins["both"]) if "both" in margins else ("feasible", None, None)
    )
    margin_lookup = [
        (
            group == "true",
            *(("half", *margins[group]) if group in margins else fallback),
        )
        for group in ("false", "true")
    ]
    margin_lookup = create_inline_df(
        spark, margin_lookup, "above_mean boolean, basis string, down double, up double"
    )
    lower = greatest(predicted_share + col("down"), lit(0.0))
    upper = greatest(coalesce(predicted_share + col("up"), lit(1.0)), lit(0.0))
    return (
        filter_holdout_rows(scored)
        .join(broadcast(margin_lookup), "above_mean")
        .select(
            "row_id",
            TARGET,
            predicted_share,
            lower.alias("low_prop"),
            upper.alias("high_prop"),
            "basis",
        )
        .withColumn("covered", col(TARGET).between(col("low_prop"), col("high_prop")))
    )


def nonlinear_salary_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the holdout season with a random forest, which can learn wage floors and age effects."""
    output_dir = output_dir or new_scratch_path(spark, "salary-forest")
    panel = ARCHIVED_PANEL.load(spark, data_dir)
    path = f"{output_dir}/salary_forest"
    train_df = training_rows(panel)
    label = finite_or_null(TARGET)
    min_label, mean_label, max_label = train_df.agg(
        F.min(label), avg(label), F.max(label)
    ).first()
    if mean_label is None:
        log.warning("there are no labelled training rows, so nothing is predicted")
        null_prediction = lit(None).cast("double").alias("predicted_prop")
        return filter_holdout_rows(panel).select(
            "row_id", label.alias(TARGET), null_prediction
        )
    fit_forest(train_df, WIDE_PREDICTORS, TARGET).write().overwrite().save(path)

    model = RandomForestRegressionModel.load(path)
    scored = predict(model, filter_holdout_rows(panel), WIDE_PREDICTORS, "share")
    # Clip to the label range: floating-point error in averaging can push a prediction just past it.
    predicted_share = least(greatest("share", lit(min_label)), lit(max_label))
    predictions = scored.select(
        "row_id", label.alias(TARGET), predicted_share.alias("predicted_prop")
    )
    baseline_rmse = rmse(col(TARGET) - mean_label).alias("baseline_rmse")
    return write_predictions(
        predictions, output_dir, "nonlinear_salary_model", baseline_rmse
    )


def median_salary_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median regression coefficients for cap share, which are robust to outlier contracts."""
    train_df = load_training(spark, data_dir).where(all_finite(CORE_COLUMNS))
    moments = compute_training_moments(train_df, CORE_PREDICTORS)
    model, train_mae = fit_least_absolute_error(train_df, CORE_COLUMNS, moments)
    terms = [("intercept", model.intercept), *zip(CORE_PREDICTORS, model.slopes)]
    return create_inline_df(
        spark,
        [(*term, train_mae, moments.n) for term in terms],
        "term string, coefficient double, train_mae double, n_train bigint",
    )


def rolling_season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the common model on each season, training only on earlier seasons."""
    panel = ARCHIVED_PANEL.load(spark, data_dir)
    fits = []
    train_moments = Moments.combine([], len(CORE_COLUMNS))
    for year, moments in compute_season_moments(panel, CORE_PREDICTORS).items():
        if has_unique_fit(train_moments):
            model = fit_least_squares(train_moments)
            fits.append(
                (year, train_moments.n, model.level, model.intercept, model.slopes)
            )
        train_moments += moments
    schema = "year int, n_train bigint, past_mean double, intercept double, slopes array<double>"

    terms = (col(name) * get("slopes", i) for i, name in enumerate(CORE_PREDICTORS))
    error = sum(terms, col("intercept")) - col(TARGET)
    return (
        panel.where(all_finite(CORE_COLUMNS))
        .join(broadcast(create_inline_df(spark, fits, schema)), "year")
        .groupBy("year", "n_train")
        .agg(
            count("*").alias("n_test"),
            rmse(error).alias("rmse"),
            avg(F.abs(error)).alias("mae"),
            rmse(col("past_mean") - col(TARGET)).alias("baseline_rmse"),
        )
    )


def league_salary_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per league and compare it with the common model on the league's holdout rows.

    Each league is aggregated to its moments first, so fitting cost does not depend on league size.
    """
    panel = ARCHIVED_PANEL.load(spark, data_dir)
    overall_moments = compute_training_moments(panel, CORE_PREDICTORS)
    common_model = fit_least_squares(overall_moments)
    split_df = panel.withColumn("held_out", col("year") == HOLDOUT_SEASON)
    split_sums = aggregate_product_sums(
        split_df, CORE_COLUMNS, overall_moments.mean, ["league_id", "held_out"]
    )
    league_sums = (
        split_sums.unionByName(
            panel.select("league_id").distinct(), allowMissingColumns=True
        )
        .groupBy("league_id")
        .agg(
            expr("any_value(sums) FILTER (WHERE NOT held_out) AS train"),
            expr("any_value(sums) FILTER (WHERE held_out) AS test"),
        )
    )
    schema = StructType.fromDDL(
        "league_id bigint, n_train bigint, n_test bigint, coefficients array<double>, "
        "league_rmse double, common_rmse double"
    )
    arrow_schema = to_arrow_schema(schema)
    empty_moments = Moments.combine([], len(CORE_COLUMNS))

    def fit_league(league: dict) -> dict:
        train_moments, test_moments = (
            (
                Moments.from_sums(league[split], overall_moments.mean)
                if league[split]
                else empty_moments
            )
            for split in ("train", "test")
        )
        league_model = (
            fit_least_squares(train_moments) if has_unique_fit(train_moments) else None
        )
        return {
            "league_id": league["league_id"],
            "n_train": train_moments.n,
            "n_test": test_moments.n,
            "coefficients": league_model
            and [league_model.intercept, *league_model.slopes],
            "league_rmse": league_model and league_model.rmse(test_moments),
            "common_rmse": common_model.rmse(test_moments),
        }

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(fit_league, batch.to_pylist())), arrow_schema
            )

    return league_sums.mapInArrow(fit_batches, schema)


def pay_residual_leaders(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank each season's most overpaid and underpaid players by the common model's residuals."""
    panel = ARCHIVED_PANEL.load(spark, data_dir)
    predicted_share = fit_salary_model(panel).prediction(CORE_PREDICTORS)
    output_columns = ["row_id", "name", TARGET, "predicted_prop", "residual"]
    stacked_residuals = (
        panel.where(all_finite(CORE_COLUMNS))
        .withColumns(
            {
                "predicted_prop": predicted_share,
                "residual": col(TARGET) - predicted_share,
            }
        )
        .selectExpr(
            "year",
            *output_columns,
            "stack(2, 'overpaid', residual, 'underpaid', -residual) AS (side, excess)",
        )
    )
    leaders = top_k_per_group(
        stacked_residuals, ["year", "side"], [desc("excess"), "row_id"], places
    )
    return leaders.select("year", "side", "place", *output_columns)


def comparable_players(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each holdout player's `k` nearest training player-seasons and their cap shares."""
    panel = ARCHIVED_PANEL.load(spark, data_dir)
    moments = compute_training_moments(panel, CORE_PREDICTORS)
    scaling_params = zip(
        CORE_PREDICTORS, moments.mean.tolist(), moments.deviation.tolist()
    )
    standardized = panel.where(all_finite(CORE_PREDICTORS)).withColumns(
        {
            name: (col(name) - mean) / (stddev or inf)
            for name, mean, stddev in scaling_params
        }
    )
    labelled_df = training_rows(standardized).where(all_finite([TARGET]))
    holdout_df = filter_holdout_rows(standardized)
    neighbours = nearest_neighbours(
        holdout_df, labelled_df, "row_id", CORE_PREDICTORS, TARGET, k
    )
    return neighbours.selectExpr(
        "row_id",
        "place",
        "neighbour_id AS neighbour_row_id",
        "distance",
        "neighbour_label AS neighbour_prop",
    )


def season_pay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate within-player season effects on cap share, controlling for the mix of players."""
    labelled_df = load_training(spark, data_dir).where(all_finite([TARGET]))
    return fit_period_effects(labelled_df, "name", "year", TARGET).withColumnRenamed(
        "base", "base_year"
    )


def age_pay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate within-player age effects on cap share, controlling for survivorship bias."""
    train_df = load_training(spark, data_dir).withColumn(
        "age", col("age").try_cast("int")
    )
    labelled_df = train_df.where(all_finite(["age", TARGET]))
    return fit_period_effects(labelled_df, "name", "age", TARGET).withColumnRenamed(
        "base", "base_age"
    )
