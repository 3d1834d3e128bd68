"""A stricter panel, keyed by the feed's player ID.

The name-keyed panel merges players who share a name, double-counts redelivered records, fans out
rows on join key collisions, and drops traded players with low mean minutes per stint. This panel
avoids all four problems.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from capshare.operators.collapse import aggregate_by_key
from capshare.plans.caps import load_caps, with_cap_share
from capshare.plans.identity import with_player_ids
from capshare.plans.listings import extract_salaries
from capshare.plans.panel import MINUTES_FLOOR
from capshare.plans.stints import combine_feeds, load_feeds
from capshare.sources.tables import PANEL_SEASONS, SALARY_PAGES, filter_seasons

ID_SEASON = ["player_id", "year"]


def player_id_panel(
    spark: SparkSession, data_dir: str, seasons: Collection[int] = PANEL_SEASONS
) -> DataFrame:
    """Return statistics and salary with exactly one row per player ID and season.

    Players with multiple listings get the maximum salary, with the count in `n_listings`.
    Listings that do not resolve to a single ID are dropped. The minutes threshold applies to the
    season total.
    """
    advanced, basic = (
        filter_seasons(feed, seasons) for feed in load_feeds(spark, data_dir)
    )
    deduplicated_feeds = (
        feed.drop("landed_at").distinct() for feed in (advanced, basic)
    )
    stats = combine_feeds(*deduplicated_feeds, seasons, ID_SEASON)

    listings = with_player_ids(
        extract_salaries(SALARY_PAGES.load(spark, data_dir), seasons), basic
    )
    salaries = aggregate_by_key(
        listings,
        ID_SEASON,
        [count("*").alias("n_listings"), F.max("salary").alias("salary")],
    )
    eligible_stats = stats.filter(col("minutes_played_total") > MINUTES_FLOOR)
    return with_cap_share(
        eligible_stats.join(salaries, ID_SEASON), load_caps(spark, data_dir)
    )
