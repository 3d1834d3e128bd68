"""Random forest regression with support for missing predictor values."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from capshare.functions.numeric import quoted
from capshare.operators.columns import all_finite

# Lower than any real statistic, so a single split can isolate the missing values.
MISSING_SENTINEL = -1e9

FOREST_PARAMS = {"numTrees": 24, "maxDepth": 6, "minInstancesPerNode": 5, "seed": 0}


def _with_features(df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    features_sql = ", ".join(
        f"double(if(abs({name}) < double('inf'), {name}, {MISSING_SENTINEL}d))"
        for name in map(quoted, predictors)
    )
    return df.withColumn("features", array_to_vector(expr(f"array({features_sql})")))


def fit_forest(
    df: DataFrame, predictors: Sequence[str], label_col: str
) -> RandomForestRegressionModel:
    """Train a random forest on all rows with a finite label."""
    train_df = _with_features(df.filter(all_finite([label_col])), predictors).select(
        "features", label_col
    )
    return RandomForestRegressor(labelCol=label_col, **FOREST_PARAMS).fit(train_df)


def predict(
    model: RandomForestRegressionModel,
    df: DataFrame,
    predictors: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add predictions as `output_col`. They average training labels, so stay within their range."""
    scored = model.transform(_with_features(df, predictors))
    return scored.select(*df.columns, col("prediction").alias(output_col))
