"""Compare the model jobs with NumPy reference fits on the sample panel and an edge-case panel."""

import json

import numpy as np
import pandas as pd
import pytest

from capshare.models import median
from capshare.models.convergence import ConvergenceError
from capshare.models.linear import LinearModel, fit_lasso
from capshare.plans import modelling, selection
from capshare.sources.schemas import PANEL_PREDICTORS
from capshare.sources.tables import ARCHIVED_PANEL
from capshare.streaming.scoring import stream_salary_scoring
from tests.helpers import INF, NAN, assert_rows, write_table

LABEL = "salary_prop"
CORE = list(modelling.CORE_PREDICTORS)
WIDE = list(modelling.WIDE_PREDICTORS)
ALL_PREDICTORS = list(PANEL_PREDICTORS)


def make_edge_case_records():
    rng = np.random.default_rng(7)
    records = []
    for i in range(260):
        record = dict(
            zip(ALL_PREDICTORS, rng.normal(10, 3, len(ALL_PREDICTORS)).tolist())
        )
        record |= {
            "name": f"player_{i % 70}" if i % 5 > 1 else f"veteran_{i % 30}",
            "year": 2016 + i % 5,
            "league_id": 1 if i < 200 else 2 if i < 250 else 3 + i % 2,
            "minutes_played_total": int(rng.integers(600, 3000)),
            "age": 25.1,
            "points": 2 * record["made_field_goals"] + record["made_free_throws"],
            "cap": None if i % 11 == 0 else 1000,
            LABEL: 0.01 * record["win_shares"] + rng.exponential(0.03),
        }
        if record["league_id"] == 2:
            record["assists"] = 3 * record["win_shares"] + 1
        if i % 9 == 0:
            record[[LABEL, "points", "steals"][i // 9 % 3]] = [None, NAN, INF, -INF][
                i % 4
            ]
        records.append(record)
    return [
        *records,
        *records[:12],
        {**records[1], "year": 2012},
        {"league_id": 9, "name": "x"},
    ]


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return data_dir
    return write_table(
        tmp_path_factory.mktemp("panel"), ARCHIVED_PANEL, make_edge_case_records()
    )


def read_panel(folder):
    return pd.read_parquet(ARCHIVED_PANEL.location(folder)).replace([INF, -INF], NAN)


def load_train_test_split(folder, predictors):
    pdf = read_panel(folder).dropna(subset=[*predictors, LABEL])
    return pdf[pdf.year != 2020], pdf[pdf.year == 2020]


def build_design_matrix(pdf, predictors):
    return np.column_stack([np.ones(len(pdf)), pdf[predictors]])


def fit(pdf, predictors=CORE):
    return np.linalg.lstsq(build_design_matrix(pdf, predictors), pdf[LABEL])[0]


def compute_errors(coefficients, pdf, predictors=CORE):
    return build_design_matrix(pdf, predictors) @ coefficients - pdf[LABEL].to_numpy()


def rmse(errors):
    return np.sqrt(np.mean(errors**2)) if len(errors) else None


def is_full_rank(pdf):
    return (
        len(pdf) > 0
        and np.linalg.matrix_rank(build_design_matrix(pdf, CORE)) == len(CORE) + 1
    )


def standardize(pdf, train, predictors):
    scale = train[predictors].std(ddof=0).where(train[predictors].nunique() > 1, INF)
    return ((pdf[predictors] - train[predictors].mean()) / scale).to_numpy()


def fit_ridge_weights(train, penalty):
    penalty_matrix = np.eye(38) * (penalty * len(train)) ** 0.5
    augmented = np.vstack([standardize(train, train, WIDE), penalty_matrix])
    return np.linalg.lstsq(
        augmented, np.append(train[LABEL] - train[LABEL].mean(), np.zeros(38))
    )[0]


def to_row_tuples(pdf):
    return pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)


def test_salary_regression(spark, folder, tmp_path):
    train, test = load_train_test_split(folder, CORE)
    holdout = read_panel(folder).query("year == 2020").dropna(subset=CORE)
    holdout["share"] = build_design_matrix(holdout, CORE) @ fit(train)
    holdout["pay"] = holdout.share * holdout.cap
    assert_rows(
        modelling.salary_regression(spark, folder, str(tmp_path)),
        to_row_tuples(holdout[["row_id", "name", LABEL, "share", "pay"]]),
    )
    errors = compute_errors(fit(train), test)
    assert json.loads(
        (tmp_path / "reports/salary_regression.json").read_text()
    ) == pytest.approx(
        {
            "n": len(test),
            "rmse": rmse(errors),
            "mae": np.abs(errors).mean(),
            "r_squared": 1 - np.mean(errors**2) / test[LABEL].var(ddof=0),
        }
    )


def test_prediction_intervals(spark, folder):
    train, _ = load_train_test_split(folder, CORE)
    fit_set = train[train.year < 2019]
    calibration_set = train[train.year == 2019]
    residuals = -compute_errors(fit(fit_set), calibration_set)
    is_high = calibration_set[LABEL] - residuals > fit_set[LABEL].mean()
    actual = (
        modelling.salary_prediction_intervals(spark, folder)
        .toPandas()
        .set_index("row_id")
    )
    holdout = read_panel(folder).query("year == 2020").dropna(subset=CORE)
    assert len(actual) == len(holdout)
    for row_id, share in zip(
        holdout.row_id, build_design_matrix(holdout, CORE) @ fit(fit_set)
    ):
        group_residuals = residuals[is_high == (share > fit_set[LABEL].mean())]
        group_residuals = group_residuals if len(group_residuals) >= 20 else residuals
        bounds = np.maximum(share + np.quantile(group_residuals, [0.05, 0.95]), 0)
        np.testing.assert_allclose(
            list(actual.loc[row_id, ["low_prop", "high_prop"]]), bounds
        )
    assert actual.covered.isna().equals(actual[LABEL].isna())
    assert actual.covered.mean() == pytest.approx(
        0.9, abs=1.5 / len(calibration_set) ** 0.5
    )


@pytest.mark.parametrize(
    ("n_errors", "expected"),
    [
        (19, [(0, 1, "feasible"), (0, 1, "feasible")]),
        (21, [(0, 0.14, "half"), (0.21, 0.39, "pooled")]),
    ],
)
def test_every_player_gets_non_negative_interval(spark, tmp_path, n_errors, expected):
    def make_player(year, points, error=0.0):
        stats = {**dict.fromkeys(CORE, 1.0), "points": points}
        return {**stats, "year": year, LABEL: points / 100 + error}

    # The label is points / 100. Only the 2019 low scorers have errors, from -0.10 to 0.10.
    calibration_rows = [
        make_player(2019, 12.0, (step - 10) / 100) for step in range(n_errors)
    ]
    rows = [
        make_player(2018, 10.0),
        make_player(2018, 30.0),
        *calibration_rows,
        make_player(2020, 5.0),
        make_player(2020, 30.0),
    ]
    folder = write_table(tmp_path, ARCHIVED_PANEL, rows)
    intervals_df = modelling.salary_prediction_intervals(spark, folder)
    assert_rows(intervals_df.select("low_prop", "high_prop", "basis"), expected)


def test_non_converging_fit_raises(spark, data_dir, monkeypatch):
    monkeypatch.setattr(median, "IDLE_PASSES", 2)
    monkeypatch.setattr(median, "STEP_LENGTHS", np.zeros(1))
    train_df = (
        ARCHIVED_PANEL.load(spark, data_dir)
        .where("year < 2020")
        .dropna(subset=[*CORE, LABEL])
    )
    moments = modelling.compute_training_moments(train_df, CORE)
    with pytest.raises(ConvergenceError, match="lasso"):
        fit_lasso(moments, 0.002, tolerance=-1)
    with pytest.raises(ConvergenceError, match="median"):
        median.fit_least_absolute_error(train_df, [*CORE, LABEL], moments)


def test_ridge(spark, folder, tmp_path):
    train, _ = load_train_test_split(folder, WIDE)
    terms = [
        ("intercept", train[LABEL].mean()),
        *zip(WIDE, fit_ridge_weights(train, 0.1)),
    ]
    assert_rows(
        selection.ridge_coefficients(spark, folder, str(tmp_path)),
        [(*term, len(train)) for term in terms],
    )
    saved_model, predictors = LinearModel.load(spark, f"{tmp_path}/ridge_model.json")
    np.testing.assert_allclose(saved_model.means, train[predictors].mean())
    np.testing.assert_allclose(
        saved_model.deviations, train[predictors].std(ddof=0), atol=1e-12
    )


def test_lasso_satisfies_kkt_conditions(spark, folder):
    train, _ = load_train_test_split(folder, ALL_PREDICTORS)
    terms = (
        selection.lasso_predictor_selection(spark, folder).toPandas().set_index("term")
    )
    weights = terms.coefficient[ALL_PREDICTORS].to_numpy()
    x = standardize(train, train, ALL_PREDICTORS)
    neg_gradient = (
        x.T @ (train[LABEL] - terms.coefficient["intercept"] - x @ weights) / len(train)
    )
    assert terms.coefficient["intercept"] == pytest.approx(train[LABEL].mean())
    assert (
        terms.selected == (terms.coefficient != 0)
    ).all() and not terms.selected.all()
    assert np.abs(neg_gradient).max() < 0.002 * 1.001
    is_active = weights != 0
    np.testing.assert_allclose(
        neg_gradient[is_active], 0.002 * np.sign(weights[is_active]), rtol=1e-3
    )


def test_cross_validation(spark, folder):
    train, _ = load_train_test_split(folder, WIDE)
    folds = []
    for log_penalty in (-3, -2, -1, 0):
        for year, test in train.groupby("year"):
            fold_train = train[train.year != year]
            centered_pred = standardize(test, fold_train, WIDE) @ fit_ridge_weights(
                fold_train, 10**log_penalty
            )
            folds.append(
                (
                    log_penalty,
                    year,
                    len(test),
                    rmse(centered_pred + fold_train[LABEL].mean() - test[LABEL]),
                )
            )
    best_log_penalty = pd.DataFrame(folds).groupby(0)[3].mean().idxmin()
    assert_rows(
        selection.season_cross_validation(spark, folder),
        [(*fold, bool(fold[0] == best_log_penalty)) for fold in folds],
    )


def test_backtest(spark, folder):
    panel = pd.concat(load_train_test_split(folder, CORE))
    expected = []
    for year, test in panel.groupby("year"):
        train = panel[panel.year < year]
        if is_full_rank(train):
            errors = compute_errors(fit(train), test)
            baseline_rmse = rmse(test[LABEL] - train[LABEL].mean())
            row_counts = len(train), len(test)
            expected.append(
                (year, *row_counts, rmse(errors), abs(errors).mean(), baseline_rmse)
            )
    assert_rows(modelling.rolling_season_backtest(spark, folder), expected)


def test_league_models(spark, folder):
    train, test = load_train_test_split(folder, CORE)
    expected = []
    for league in read_panel(folder).league_id.unique().tolist():
        league_train = train[train.league_id == league]
        league_test = test[test.league_id == league]
        league_result = None, None
        if is_full_rank(league_train):
            league_result = list(fit(league_train)), rmse(
                compute_errors(fit(league_train), league_test)
            )
        expected.append(
            (
                league,
                len(league_train),
                len(league_test),
                *league_result,
                rmse(compute_errors(fit(train), league_test)),
            )
        )
    assert_rows(modelling.league_salary_models(spark, folder), expected)


def test_residual_leaders(spark, folder):
    train, test = load_train_test_split(folder, CORE)
    panel = pd.concat([train, test])
    panel["share"] = (build_design_matrix(panel, CORE) * fit(train)).sum(axis=1)
    panel["residual"] = panel[LABEL] - panel.share
    expected = []
    for year, season in panel.groupby("year"):
        for side, ascending in [("overpaid", False), ("underpaid", True)]:
            top = season.sort_values(
                ["residual", "row_id"], ascending=[ascending, True]
            ).head(10)
            top_rows = to_row_tuples(
                top[["row_id", "name", LABEL, "share", "residual"]]
            )
            expected += [
                (year, side, rank, *row) for rank, row in enumerate(top_rows, start=1)
            ]
    assert_rows(modelling.pay_residual_leaders(spark, folder), expected)


def test_comparable_players(spark, folder):
    train, _ = load_train_test_split(folder, CORE)
    queries = read_panel(folder).query("year == 2020").dropna(subset=CORE)
    train_vectors = standardize(train, train, CORE)
    expected = []
    for row_id, query in zip(queries.row_id, standardize(queries, train, CORE)):
        nearest = train.assign(distance=np.linalg.norm(train_vectors - query, axis=1))
        nearest = nearest.sort_values(["distance", "row_id"]).head(5)[
            ["row_id", "distance", LABEL]
        ]
        expected += [
            (row_id, rank, *row)
            for rank, row in enumerate(to_row_tuples(nearest), start=1)
        ]
    assert_rows(modelling.comparable_players(spark, folder), expected)


def test_principal_components(spark, folder):
    train = read_panel(folder).query("year != 2020")[WIDE].dropna()
    correlations = train.loc[:, train.nunique() > 1].corr().to_numpy()
    actual = (
        selection.predictor_components(spark, folder)
        .toPandas()
        .sort_values("component")
    )
    eigenvectors = np.array(actual.loadings.tolist())
    eigenvalues = actual.eigenvalue.to_numpy()
    np.testing.assert_allclose(eigenvalues, np.linalg.eigvalsh(correlations)[::-1][:10])
    np.testing.assert_allclose(
        actual.cumulative, eigenvalues.cumsum() / len(correlations)
    )
    np.testing.assert_allclose(
        eigenvectors @ correlations, eigenvectors * eigenvalues[:, None], atol=1e-9
    )
    np.testing.assert_allclose(eigenvectors @ eigenvectors.T, np.eye(10), atol=1e-9)


def test_prune_correlated_predictors(spark, folder):
    abs_corr = (
        read_panel(folder)
        .query("year != 2020")[[*ALL_PREDICTORS, LABEL]]
        .corr()
        .abs()
        .fillna(0)
    )
    remaining, expected = list(ALL_PREDICTORS), []
    while True:
        pairs = [(a, b) for i, a in enumerate(remaining) for b in remaining[i + 1 :]]
        pair = max(pairs, key=lambda pair: abs_corr.at[pair])
        if abs_corr.at[pair] <= 0.9:
            break
        retained, dropped = sorted(pair, key=lambda name: -abs_corr.at[name, LABEL])
        remaining.remove(dropped)
        expected.append(
            (dropped, False, len(expected) + 1, retained, abs_corr.at[pair])
        )
    expected += [(name, True, None, None, None) for name in remaining]
    assert_rows(selection.prune_correlated_predictors(spark, folder), expected)


def test_forward_selection(spark, folder):
    train, test = load_train_test_split(folder, ALL_PREDICTORS)

    def compute_rmse(predictors, pdf):
        return rmse(compute_errors(fit(train, predictors), pdf, predictors))

    selected, expected = [], []
    for step in range(1, 9):
        candidate_mse = {
            name: compute_rmse([*selected, name], train) ** 2
            for name in ALL_PREDICTORS
            if name not in selected
        }
        selected.append(
            next(
                n
                for n in candidate_mse
                if candidate_mse[n] <= min(candidate_mse.values()) * (1 + 1e-9)
            )
        )
        expected.append(
            (
                step,
                selected[-1],
                compute_rmse(selected, train),
                compute_rmse(selected, test),
            )
        )
    assert_rows(selection.forward_predictor_selection(spark, folder), expected)


@pytest.mark.parametrize(
    ("job", "period"),
    [(modelling.season_pay_effects, "year"), (modelling.age_pay_effects, "age")],
)
def test_pay_effects(spark, folder, job, period):
    train = read_panel(folder).query("year != 2020").dropna(subset=[LABEL, period])
    train["base"] = train["period"] = train[period].astype(int)
    dummies = pd.get_dummies(train[["name", "period"]].astype(str), dtype=float)
    effects = dict(zip(dummies, np.linalg.lstsq(dummies, train[LABEL])[0]))
    for key in ["name", "period"] * train.period.nunique():
        train["base"] = train.groupby(key).base.transform("min")
    assert_rows(
        job(spark, folder),
        [
            (level, n, base, effects[f"period_{level}"] - effects[f"period_{base}"])
            for (level, base), n in train.groupby(["period", "base"]).size().items()
        ],
    )


def test_median_regression_minimizes_absolute_error(spark, folder):
    train, _ = load_train_test_split(folder, CORE)
    x = build_design_matrix(train, CORE)
    y = train[LABEL].to_numpy()
    irls_coefficients = fit(train)
    for _ in range(2000):
        sqrt_weights = np.maximum(np.abs(y - x @ irls_coefficients), 1e-9) ** -0.5
        irls_coefficients = np.linalg.lstsq(
            x * sqrt_weights[:, None], y * sqrt_weights
        )[0]
    terms = (
        modelling.median_salary_regression(spark, folder).toPandas().set_index("term")
    )
    mae = np.abs(compute_errors(terms.coefficient[["intercept", *CORE]], train)).mean()
    assert mae <= np.abs(compute_errors(irls_coefficients, train)).mean() * 1.001
    assert list(terms.train_mae) == pytest.approx([mae] * 7)
    assert set(terms.n_train) == {len(train)}


def test_forest_scores_all_holdout_rows_and_beats_mean_baseline(
    spark, folder, tmp_path
):
    train, test = load_train_test_split(folder, [])
    actual = modelling.nonlinear_salary_model(spark, folder, str(tmp_path)).toPandas()
    assert sorted(actual.row_id) == sorted(
        read_panel(folder).query("year == 2020").row_id
    )
    assert actual.predicted_prop.between(train[LABEL].min(), train[LABEL].max()).all()
    metrics = json.loads((tmp_path / "reports/nonlinear_salary_model.json").read_text())
    assert metrics["rmse"] == pytest.approx(
        rmse((actual.predicted_prop - actual[LABEL]).dropna())
    )
    assert metrics["baseline_rmse"] == pytest.approx(
        rmse(test[LABEL] - train[LABEL].mean())
    )
    assert metrics["rmse"] <= 0.9 * metrics["baseline_rmse"]


def test_stream_scoring(spark, folder):
    coefficients = fit(load_train_test_split(folder, CORE)[0])
    expected = []
    for (league, year), group in read_panel(folder).groupby(["league_id", "year"]):
        errors = compute_errors(coefficients, group.dropna(subset=[*CORE, LABEL]))
        mae = np.abs(errors).mean() if len(errors) else None
        row_counts = len(errors), len(group) - len(errors)
        expected.append((int(league), int(year), *row_counts, mae, rmse(errors)))
    assert_rows(stream_salary_scoring(spark, folder), expected)


def test_empty_training_set_is_logged(spark, tmp_path, caplog):
    folder = write_table(
        tmp_path, ARCHIVED_PANEL, [{**make_edge_case_records()[1], "year": 2020}]
    )
    assert modelling.salary_regression(spark, folder).first().predicted_prop == 0
    assert (
        modelling.nonlinear_salary_model(spark, folder).first().predicted_prop is None
    )
    assert (
        "no usable training rows" in caplog.text
        and "no labelled training rows" in caplog.text
    )
    for job in (
        modelling.rolling_season_backtest,
        modelling.season_pay_effects,
        modelling.comparable_players,
        selection.season_cross_validation,
        selection.forward_predictor_selection,
        selection.predictor_components,
    ):
        assert job(spark, folder).isEmpty()
