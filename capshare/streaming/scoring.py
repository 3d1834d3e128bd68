"""Streaming job that monitors a saved salary model's prediction error on incoming panel rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from capshare.models.linear import LinearModel
from capshare.operators.columns import all_finite
from capshare.plans.modelling import CORE_PREDICTORS, fit_salary_model, rmse
from capshare.plans.profiling import TARGET
from capshare.runtime import new_scratch_path
from capshare.sources.tables import ARCHIVED_PANEL
from capshare.streaming.jobs import StreamJob
from capshare.streaming.listings import LEAGUE_SEASON
from capshare.streaming.sinks import AggregateTable


@dataclass(frozen=True)
class SalaryScoringStream(StreamJob):
    """Scores panel rows with the model at `model_path` and tracks error by league and season."""

    model_path: str

    sources = (ARCHIVED_PANEL,)

    @property
    def table(self) -> AggregateTable:
        return AggregateTable(
            self.spark, f"{self.output_dir}/model_errors", LEAGUE_SEASON
        )

    def changes(self, panel: DataFrame) -> DataFrame:
        model, predictors = LinearModel.load(self.spark, self.model_path)
        residual = model.prediction(predictors) - col(TARGET)
        scored = panel.withColumn(
            "error", when(all_finite([*predictors, TARGET]), residual)
        )
        error = col("error")
        return scored.groupBy(*LEAGUE_SEASON).agg(
            count(error).alias("n_scored"),
            count_if(error.isNull()).alias("n_skipped"),
            avg(F.abs(error)).alias("mae"),
            rmse(error).alias("rmse"),
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def stream_salary_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the salary model, then replay the panel as a stream and return error metrics."""
    output_dir = output_dir or new_scratch_path(spark, "salary-scoring")
    path = f"{output_dir}/salary_model.json"
    fit_salary_model(ARCHIVED_PANEL.load(spark, data_dir)).save(
        spark, path, CORE_PREDICTORS
    )
    return SalaryScoringStream.in_folder(spark, output_dir, model_path=path).replay(
        data_dir
    )
