"""The main job: build one table of statistics, salary and cap share by player and season."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from capshare.functions.names import name_key, with_name_key
from capshare.operators.collapse import sum_aggregates
from capshare.operators.columns import union_by_name
from capshare.operators.joins import find_hot_keys, join_skewed
from capshare.operators.ordering import limit_with_row_numbers
from capshare.plans.caps import (
    load_caps,
    read_cap_history,
    with_cap,
    with_cap_share,
    write_cap_lines,
)
from capshare.plans.listings import extract_salaries, write_salary_table
from capshare.plans.stints import combine_feeds, load_feeds, write_season_stats
from capshare.runtime import (
    collect_small,
    create_inline_df,
    materialize,
    run_concurrently,
    new_scratch_path,
)
from capshare.sources.csv_files import write_csv
from capshare.sources.outputs import report, write_parquet
from capshare.sources.schemas import PANEL
from capshare.sources.tables import (
    ADVANCED_STINTS,
    BASIC_STINTS,
    CAP_HISTORY,
    PANEL_SEASONS,
    SALARY_PAGES,
)

# Rate statistics based on this many minutes or fewer are too noisy to model.
MINUTES_FLOOR = 500

KEY_SEASON = ("name_key", "year")


@dataclass(frozen=True)
class PanelInputs:
    """Paths to the panel's four inputs. The cap history may be Parquet or a `.csv` file."""

    advanced_stints: str
    basic_stints: str
    salary_pages: str
    cap_history: str

    @classmethod
    def in_folder(cls, data_dir: str) -> "PanelInputs":
        tables = (ADVANCED_STINTS, BASIC_STINTS, SALARY_PAGES, CAP_HISTORY)
        return cls(*(table.location(data_dir) for table in tables))


@dataclass(frozen=True)
class PanelConfig:
    """Configuration for a panel's join key, player filter and extra output columns.

    By default `floor` applies to mean minutes per stint; set `floor_column` to
    `minutes_played_total` to use the season total. `further` selects extra columns from either
    side of the join, where the raw player names are `stats_name` and `listed_name`.
    `listing_extras` makes the listings' extra columns available to `further`.
    """

    key_rule: Callable[[str], Column] = name_key
    further: Sequence[Column | str] = ()
    listing_extras: bool = False
    floor: float = MINUTES_FLOOR
    floor_column: str = "minutes_played"

    def is_regular(self) -> Column:
        return col(self.floor_column) > self.floor


PLAIN = PanelConfig()


def _join_panel_inputs(
    stats: DataFrame, salaries: DataFrame, caps: DataFrame, layout: PanelConfig
) -> DataFrame:
    regulars = stats.filter(layout.is_regular()).withColumnRenamed("name", "stats_name")
    salaries = salaries.withColumnRenamed("name", "listed_name")
    joined = join_skewed(
        salaries, regulars, KEY_SEASON, "inner", find_hot_keys(salaries, KEY_SEASON)
    )
    renamed = joined.withColumnRenamed("name_key", "name")
    return with_cap_share(renamed, caps).select(*PANEL.names, *layout.further)


def assemble_panel(
    stats: DataFrame, salaries: DataFrame, caps: DataFrame, layout: PanelConfig = PLAIN
) -> DataFrame:
    """Join statistics to salaries on name key and season, and add the cap share.

    Unmatched rows are dropped. Spellings or listings that share a join key cause row fan-out.
    """
    stats, salaries = (
        with_name_key(df, rule=layout.key_rule) for df in (stats, salaries)
    )
    return _join_panel_inputs(stats, materialize(salaries), caps, layout)


def count_rows_by_stage(
    stats: DataFrame,
    salaries: DataFrame,
    caps: DataFrame,
    seasons: Collection[int],
    layout: PanelConfig = PLAIN,
) -> DataFrame:
    """Count each season's join input rows, joined rows, rows without a cap and final panel rows.

    `stats` and `salaries` must already have `name_key`. The join cardinality is computed as a sum
    of products of per-key counts, so the join itself is never executed.
    """
    regular_flag = layout.is_regular().cast("int").alias("n_regulars")
    unioned = union_by_name(
        [
            stats.select("name_key", "year", lit(1).alias("n_stats"), regular_flag),
            salaries.select("name_key", "year", lit(1).alias("n_salaries")),
            create_inline_df(
                stats.sparkSession, [(year,) for year in seasons], "year int"
            ),
        ]
    )
    per_key = unioned.groupBy("name_key", "year").agg(
        *sum_aggregates(["n_stats", "n_regulars", "n_salaries"])
    )
    per_season = per_key.groupBy("year").agg(
        *sum_aggregates(["n_stats", "n_salaries"]),
        expr("sum(n_stats * n_salaries) AS n_joined"),
        expr("sum(n_regulars * n_salaries) AS n_panel"),
    )
    ranked = limit_with_row_numbers(
        with_cap(per_season, caps), [desc("n_joined"), "year"], len(seasons)
    )
    return ranked.selectExpr(
        "year",
        "n_stats",
        "n_salaries",
        "n_joined",
        "if(cap IS NULL, n_joined, 0) AS n_without_cap",
        "n_panel",
        "pos + 1 AS frequency_rank",
    )


def write_panel(
    stats: DataFrame,
    inputs: PanelInputs,
    seasons: Collection[int],
    output_dir: str,
    layout: PanelConfig = PLAIN,
) -> DataFrame:
    """Write the outputs of `build_panel` from statistics already combined across the feeds.

    Each join input is written with its key, and the panel is written to Parquet before it is
    exported or returned, so the keys and the join are computed only once.
    """
    spark = stats.sparkSession
    key_rule = layout.key_rule
    pages = SALARY_PAGES.read(spark, inputs.salary_pages)
    join_inputs = run_concurrently(
        spark,
        lambda: write_season_stats(with_name_key(stats, rule=key_rule), output_dir),
        lambda: write_salary_table(
            pages, seasons, output_dir, key_rule, layout.listing_extras
        ),
        lambda: write_cap_lines(
            read_cap_history(spark, inputs.cap_history), output_dir
        ),
    )

    def write_rows() -> DataFrame:
        panel = write_parquet(
            _join_panel_inputs(*join_inputs, layout), f"{output_dir}/panel_parquet"
        )
        write_csv(panel, f"{output_dir}/panel")
        return panel

    def write_report() -> None:
        season_counts = sorted(
            collect_small(count_rows_by_stage(*join_inputs, seasons, layout))
        )
        report(
            spark,
            output_dir,
            "panel",
            {"seasons": [row.asDict() for row in season_counts]},
        )

    return run_concurrently(spark, write_rows, write_report)[0]


def build_panel(
    spark: SparkSession,
    inputs: PanelInputs,
    seasons: Collection[int],
    output_dir: str,
    layout: PanelConfig = PLAIN,
) -> DataFrame:
    """Build the panel for `seasons`, write it as CSV to `output_dir/panel`, and return it.

    Also writes the panel as Parquet, the intermediate tables, their quarantined rows and `reports`
    to `output_dir`. A rerun overwrites them all.
    """
    advanced = ADVANCED_STINTS.read(spark, inputs.advanced_stints)
    basic = BASIC_STINTS.read(spark, inputs.basic_stints)
    return write_panel(
        combine_feeds(advanced, basic, seasons), inputs, seasons, output_dir, layout
    )


def salary_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Collection[int] = PANEL_SEASONS,
) -> DataFrame:
    """Build the player-by-season table of statistics, salary and cap share."""
    output_dir = output_dir or new_scratch_path(spark, "salary-panel")
    return build_panel(spark, PanelInputs.in_folder(data_dir), seasons, output_dir)


def panel_build_checks(
    spark: SparkSession, data_dir: str, seasons: Collection[int] = PANEL_SEASONS
) -> DataFrame:
    """Return per-season row counts before and after the panel's salary join."""
    stats = combine_feeds(*load_feeds(spark, data_dir), seasons)
    salaries = extract_salaries(SALARY_PAGES.load(spark, data_dir), seasons)
    keyed_inputs = map(with_name_key, (stats, salaries))
    return count_rows_by_stage(*keyed_inputs, load_caps(spark, data_dir), seasons)
