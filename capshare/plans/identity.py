"""Player entity resolution: name join keys, unmatched keys, key collisions and join fan-out."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    every,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    some,
    struct,
    when,
)

from capshare.functions.names import (
    normalize_name_key,
    name_key,
    extract_name_suffix,
    with_name_key,
)
from capshare.functions.parsing import before_comma
from capshare.functions.transliteration import latin_key, romanise
from capshare.operators.components import connected_components
from capshare.operators.edit_distance import find_fuzzy_matches
from capshare.operators.joins import find_hot_keys, join_skewed
from capshare.plans.salaries import load_salaries
from capshare.plans.stints import load_feeds
from capshare.runtime import materialize
from capshare.sources.tables import BASIC_STINTS, NATIVE_NAMES, SALARY_ROWS

SEASON_KEY = ["year", "name_key"]


def _load_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    salary_names_df = SALARY_ROWS.load(spark, data_dir).select(
        before_comma("name_text").alias("name")
    )
    names_df = BASIC_STINTS.load(spark, data_dir).select("name").union(salary_names_df)
    return names_df.filter("name IS NOT NULL").distinct()


def name_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw name in the stats and salary listings with its join key."""
    return _load_distinct_names(spark, data_dir).withColumn(
        "name_key", name_key("name")
    )


def _with_romanised_keys(names_df: DataFrame) -> DataFrame:
    key_exprs = {
        "latin_key": latin_key("name"),
        "ascii_key": romanise(name_key("name")),
    }
    is_ascii = octet_length("latin_key") == length("latin_key")
    return names_df.withColumns(key_exprs).withColumn("is_ascii", is_ascii)


def transliterated_name_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw name with its standard join key and its romanised keys.

    `latin_key` uses passport-style transliteration. `ascii_key` follows rosters that write the
    Cyrillic letters zhe, kha and tse as j, h and c. `is_ascii` is false for names in a script
    with no supported romanisation.
    """
    return _with_romanised_keys(name_dictionary(spark, data_dir))


def native_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct native name of foreign players with its row count and romanised keys."""
    names_df = NATIVE_NAMES.load(spark, data_dir).filter("name IS NOT NULL")
    return _with_romanised_keys(
        names_df.groupBy("name").agg(count("*").alias("n_entries"))
    )


def _load_keys_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each season's name keys. `side` is the only source with the key, or null if in both."""
    stats_df = BASIC_STINTS.load(spark, data_dir).selectExpr(
        "year", "name", "false AS listed"
    )
    salaries_df = load_salaries(spark, data_dir, "name").selectExpr(
        "year", "name", "true AS listed"
    )
    only_side = when(every("listed"), "salary").when(~some("listed"), "stats")
    return (
        with_name_key(stats_df.union(salaries_df))
        .groupBy(*SEASON_KEY)
        .agg(
            only_side.alias("side"),
            count("*").alias("n_rows"),
            F.min("name").alias("example"),
        )
    )


def unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's keys found on only one side, which an inner join would silently drop."""
    unmatched_df = _load_keys_by_side(spark, data_dir).filter("side IS NOT NULL")
    return unmatched_df.selectExpr(
        "side", *SEASON_KEY, "n_rows", "example AS example_name"
    )


def name_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name keys shared by multiple spellings, player IDs or salary rows in a season."""
    player_counts_df = (
        with_name_key(BASIC_STINTS.load(spark, data_dir))
        .groupBy(*SEASON_KEY)
        .agg(
            count_distinct("name").alias("n_spellings"),
            count_distinct("player_id").alias("n_player_ids"),
        )
    )
    salary_groups = with_name_key(load_salaries(spark, data_dir, "name")).groupBy(
        *SEASON_KEY
    )
    return (
        player_counts_df.join(
            salary_groups.agg(count("*").alias("n_listings")), SEASON_KEY, "left"
        )
        .fillna(0, "n_listings")
        .filter("greatest(n_spellings, n_player_ids, n_listings) > 1")
        .withColumn("n_joined", col("n_spellings") * col("n_listings"))
    )


def fuzzy_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unmatched salary key to the closest unmatched stats key within edit distance 2."""
    unmatched_df = unmatched_names(spark, data_dir).select("side", *SEASON_KEY)
    unmatched_df = materialize(unmatched_df).filter("name_key != ''")
    salary_keys_df, stats_keys_df = (
        unmatched_df.filter(col("side") == side).selectExpr(
            "year", f"name_key AS {side}_key"
        )
        for side in ("salary", "stats")
    )
    best_match = F.min(struct("distance", "stats_key"))
    return (
        find_fuzzy_matches(
            salary_keys_df, "salary_key", stats_keys_df, "stats_key", ["year"]
        )
        .groupBy("year", "salary_key")
        .agg(
            best_match["stats_key"].alias("stats_key"),
            best_match["distance"].alias("distance"),
            count("*").alias("n_candidates"),
        )
    )


def name_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of unmatched keys that differ only in script, spacing or a suffix such as Jr.

    A pair is returned only if no third key in the season, matched or not, has the same normalized
    form, and never if the two keys have different suffixes. Unlike fuzzy matches, these aliases can
    therefore be applied without manual review. Blank names are never paired.
    """

    def get_side_key(side: str) -> Column:
        return F.min(when(col("side") == side, col("name_key"))).alias(f"{side}_key")

    suffix = extract_name_suffix("romanised")
    is_unambiguous = (count("*") == 2) & F.min(suffix).eqNullSafe(F.max(suffix))
    return (
        _load_keys_by_side(spark, data_dir)
        .withColumn("romanised", romanise("name_key"))
        .groupBy("year", normalize_name_key("romanised").alias("shared_form"))
        .agg(
            get_side_key("salary"),
            get_side_key("stats"),
            is_unambiguous.alias("unrivalled"),
        )
        .filter("unrivalled AND salary_key RLIKE '[^-_]' AND stats_key IS NOT NULL")
        .drop("unrivalled")
    )


def with_player_ids(salaries_df: DataFrame, stints_df: DataFrame) -> DataFrame:
    """Add the matching stints' `player_id`, the match `basis` and `n_candidates` to each salary.

    Candidates are aggregated per join key first, so players sharing a name never cause fan-out.
    """
    by_name_df = with_name_key(stints_df).filter("player_id IS NOT NULL")
    by_team_df = with_name_key(by_name_df, "team", "team_key")
    unique_id = when(F.min("player_id") == F.max("player_id"), F.min("player_id"))
    keyed_salaries_df = salaries_df.withColumns(
        {"name_key": name_key("name"), "team_key": name_key("team")}
    )
    linked_df = keyed_salaries_df = materialize(keyed_salaries_df)
    for level, keyed_stints_df, join_keys in [
        ("name", by_name_df, SEASON_KEY),
        ("team", by_team_df, [*SEASON_KEY, "team_key"]),
    ]:
        candidates_df = keyed_stints_df.groupBy(*join_keys).agg(
            count_distinct("player_id").alias(f"n_by_{level}"),
            unique_id.alias(f"id_by_{level}"),
        )
        linked_df = join_skewed(
            linked_df,
            candidates_df,
            join_keys,
            "left",
            find_hot_keys(keyed_salaries_df, join_keys),
        )
    match_basis = (
        when(isnull("n_by_name"), "none")
        .when(isnotnull("id_by_name"), "name")
        .when(isnotnull("id_by_team"), "team")
        .otherwise("ambiguous")
    )
    return linked_df.select(
        *salaries_df.columns,
        coalesce("id_by_name", "id_by_team").alias("player_id"),
        match_basis.alias("basis"),
        coalesce("n_by_name", lit(0)).alias("n_candidates"),
    )


def link_salaries_to_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the feed's player ID for each salary row, disambiguating shared names by team."""
    salaries_df = load_salaries(spark, data_dir, "name", "team")
    return with_player_ids(salaries_df, BASIC_STINTS.load(spark, data_dir)).drop(
        "name", "team"
    )


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster player IDs into connected components linked by shared name keys.

    Clusters reveal renamed players, reissued IDs and different players with the same name.
    """
    advanced_df, basic_df = (
        df.select("player_id", "name") for df in load_feeds(spark, data_dir)
    )
    names_df = advanced_df.union(basic_df).filter("player_id IS NOT NULL")
    id_keys_df = materialize(with_name_key(names_df).drop("name").distinct()).filter(
        "name_key != ''"
    )

    # Linking each ID to its key's minimum ID yields the same components as linking all pairs.
    min_ids_df = id_keys_df.groupBy("name_key").agg(F.min("player_id").alias("owner"))
    joined_df = join_skewed(
        id_keys_df,
        min_ids_df,
        ["name_key"],
        "inner",
        find_hot_keys(id_keys_df, ["name_key"]),
    )
    edges_df = materialize(joined_df.select("player_id", "owner"))
    components_df = connected_components(edges_df, "player_id", "owner")

    # Each key belongs to one cluster, so counting it only at its minimum ID avoids double counting.
    key_counts_df = edges_df.groupBy("player_id").agg(
        expr("count_if(player_id = owner) AS n_keys")
    )
    members_df = key_counts_df.join(
        components_df, col("player_id") == col("node"), "left"
    ).select(
        "player_id", coalesce("component", "player_id").alias("cluster_id"), "n_keys"
    )
    cluster_sizes_df = members_df.groupBy("cluster_id").agg(
        count("*").alias("n_ids"), F.sum("n_keys").alias("n_keys")
    )
    hot_clusters = find_hot_keys(components_df, ["component"])
    result_df = join_skewed(
        members_df.drop("n_keys"),
        cluster_sizes_df,
        ["cluster_id"],
        "inner",
        hot_clusters,
    )
    return result_df.select("player_id", "cluster_id", "n_ids", "n_keys")
