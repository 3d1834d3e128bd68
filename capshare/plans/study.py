"""End-to-end pipeline from raw feeds and stored pages to salary predictions."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from capshare.plans.modelling import fit_and_predict, write_predictions
from capshare.plans.panel import PanelInputs, build_panel
from capshare.plans.profiling import HOLDOUT_SEASON, profile_panel
from capshare.runtime import run_concurrently, new_scratch_path
from capshare.sources.csv_files import read_csv
from capshare.sources.schemas import PANEL
from capshare.sources.tables import PANEL_SEASONS


def run_study(
    spark: SparkSession,
    inputs: PanelInputs,
    seasons: Collection[int],
    holdout: int,
    output_dir: str,
) -> DataFrame:
    """Build the panel, then profile and model its CSV, and return the holdout predictions.

    In addition to the output of `build_panel`, writes `profile`, `salary_model.json` and
    `salary_predictions` to `output_dir`, with prediction error metrics under `reports`. The result
    is empty if there are no training rows.
    """
    build_panel(spark, inputs, seasons, output_dir)
    csv_path = f"{output_dir}/panel"

    def predict() -> DataFrame:
        panel = read_csv(spark, csv_path, PANEL)
        predictions, n_train = fit_and_predict(
            panel, ["name", "salary"], output_dir, holdout
        )
        result_df = predictions.withColumn("n_train", lit(n_train).cast("bigint"))
        return write_predictions(
            result_df.filter("n_train > 0"), output_dir, "salary_predictions"
        )

    def profile() -> DataFrame:
        return profile_panel(spark, csv_path, holdout, f"{output_dir}/profile")

    return run_concurrently(spark, predict, profile)[0]


def raw_to_salary_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and profile the panel, fit the salary model on it, and predict the last season."""
    inputs = PanelInputs.in_folder(data_dir)
    study_dir = output_dir or new_scratch_path(spark, "study")
    return run_study(spark, inputs, PANEL_SEASONS, HOLDOUT_SEASON, study_dir)
