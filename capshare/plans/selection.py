"""Feature selection and regularisation tuning for the salary model.

Each job reads the panel once. Some predictors are sums of others (perfectly collinear), so
ordinary least squares on the full predictor set is not supported.
"""

from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from capshare.models.linear import (
    LinearModel,
    forward_selection,
    fit_lasso,
    fit_least_squares,
    fit_ridge,
)
from capshare.models.redundancy import principal_components, prune_correlated
from capshare.operators.moments import Moments, collect_moments, pairwise_correlations
from capshare.plans.modelling import (
    WIDE_PREDICTORS,
    compute_season_moments,
    compute_training_moments,
)
from capshare.plans.profiling import HOLDOUT_SEASON, TARGET, load_training
from capshare.runtime import create_inline_df, new_scratch_path
from capshare.sources.schemas import PANEL_PREDICTORS
from capshare.sources.tables import ARCHIVED_PANEL

PENALTY_EXPONENTS = (-3, -2, -1, 0)


def _get_standardized_coefficients(
    model: LinearModel, predictors: tuple[str, ...]
) -> list[tuple[str, float]]:
    return [("intercept", model.level), *zip(predictors, model.weights.tolist())]


def ridge_coefficients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = 0.1,
) -> DataFrame:
    """Fit and save a ridge model on the wide predictors, and return its standardised coefficients."""
    output_dir = output_dir or new_scratch_path(spark, "ridge-model")
    train_moments = compute_training_moments(
        ARCHIVED_PANEL.load(spark, data_dir), WIDE_PREDICTORS
    )
    model = fit_ridge(train_moments, penalty)
    model.save(spark, f"{output_dir}/ridge_model.json", WIDE_PREDICTORS)
    rows = [
        (*term, train_moments.n)
        for term in _get_standardized_coefficients(model, WIDE_PREDICTORS)
    ]
    return create_inline_df(
        spark, rows, "term string, coefficient double, n_train bigint"
    )


def lasso_predictor_selection(
    spark: SparkSession, data_dir: str, penalty: float = 0.002
) -> DataFrame:
    """Return standardised lasso coefficients. Predictors with a zero coefficient can be dropped."""
    model = fit_lasso(
        compute_training_moments(
            ARCHIVED_PANEL.load(spark, data_dir), PANEL_PREDICTORS
        ),
        penalty,
    )
    terms = _get_standardized_coefficients(model, PANEL_PREDICTORS)
    rows = [(term, weight, weight != 0) for term, weight in terms]
    return create_inline_df(
        spark, rows, "term string, coefficient double, selected boolean"
    )


def season_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-season-out ridge RMSE for each penalty and training season."""
    season_moments = compute_season_moments(
        load_training(spark, data_dir), WIDE_PREDICTORS
    )
    rows = []
    if len(season_moments) > 1:
        n_columns = len(WIDE_PREDICTORS) + 1
        train_folds = {
            year: Moments.combine(
                (season_moments[other] for other in season_moments if other != year),
                n_columns,
            )
            for year in season_moments
        }
        errors = {
            exponent: {
                year: fit_ridge(train_folds[year], 10.0**exponent).rmse(
                    season_moments[year]
                )
                for year in season_moments
            }
            for exponent in PENALTY_EXPONENTS
        }
        best_exponent = min(
            errors, key=lambda exponent: (fmean(errors[exponent].values()), -exponent)
        )
        rows = [
            (exponent, year, season_moments[year].n, rmse, exponent == best_exponent)
            for exponent, rmse_by_year in errors.items()
            for year, rmse in rmse_by_year.items()
        ]
    schema = "penalty_exponent int, year int, n bigint, rmse double, best boolean"
    return create_inline_df(spark, rows, schema)


def forward_predictor_selection(
    spark: SparkSession, data_dir: str, steps: int = 8
) -> DataFrame:
    """Run forward selection and return each step's added predictor, training and holdout RMSE."""
    season_moments = compute_season_moments(
        ARCHIVED_PANEL.load(spark, data_dir), PANEL_PREDICTORS
    )
    n_columns = len(PANEL_PREDICTORS) + 1
    holdout_moments = season_moments.pop(HOLDOUT_SEASON, Moments.combine([], n_columns))
    train_moments = Moments.combine(season_moments.values(), n_columns)
    rows = []
    for selected in forward_selection(train_moments, steps):
        train_subset, holdout_subset = (
            split.select([*selected, -1]) for split in (train_moments, holdout_moments)
        )
        model = fit_least_squares(train_subset)
        added_predictor = PANEL_PREDICTORS[selected[-1]]
        rows.append(
            (
                len(selected),
                added_predictor,
                model.rmse(train_subset),
                model.rmse(holdout_subset),
            )
        )
    schema = "step int, predictor string, train_rmse double, holdout_rmse double"
    return create_inline_df(spark, rows, schema)


def prune_correlated_predictors(
    spark: SparkSession, data_dir: str, limit: float = 0.9
) -> DataFrame:
    """Flag predictors to drop, with their correlated partner, so no pair correlates above `limit`."""
    names = PANEL_PREDICTORS
    _, correlations = pairwise_correlations(
        load_training(spark, data_dir), [*names, TARGET]
    )
    dropped = {
        names[dropped_idx]: (
            False,
            step,
            names[partner_idx],
            abs(correlations[dropped_idx, partner_idx]),
        )
        for step, (dropped_idx, partner_idx) in enumerate(
            prune_correlated(correlations, limit), start=1
        )
    }
    rows = [(name, *dropped.get(name, (True, None, None, None))) for name in names]
    schema = "predictor string, kept boolean, dropped_in int, partner string, pair_corr double"
    return create_inline_df(spark, rows, schema)


def predictor_components(
    spark: SparkSession, data_dir: str, components: int = 10
) -> DataFrame:
    """Return the leading principal components of the wide predictors and their explained variance."""
    season_moments = collect_moments(
        load_training(spark, data_dir), WIDE_PREDICTORS, "year"
    )
    eigenvalues, eigenvectors = principal_components(
        Moments.combine(season_moments.values(), len(WIDE_PREDICTORS))
    )
    explained_ratio = eigenvalues / max(len(eigenvalues), 1)
    return create_inline_df(
        spark,
        zip(
            range(1, components + 1),
            eigenvalues,
            explained_ratio,
            explained_ratio.cumsum(),
            eigenvectors,
        ),
        "component int, eigenvalue double, explained double, cumulative double, "
        "loadings array<double>",
    )
