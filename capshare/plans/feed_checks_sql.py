"""DuckDB reference queries for the exact (non-approximate) jobs in `feed_checks`."""

from capshare.plans.stints_sql import (
    RATE_COLLAPSE_TOTALS,
    SEASON_STATS,
    WEIGHTED_COLLAPSE,
)

_NULL_COUNTS_TEMPLATE = """
SELECT '{0}' AS source, column_name, n_rows, n_missing FROM (
    SELECT count(*) AS n_rows,
           count(if(COLUMNS(*) IS NULL
                    OR typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', 1, NULL))
    FROM {0}
) UNPIVOT (n_missing FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
"""

NULL_COUNTS = f"WITH season_stats AS ({SEASON_STATS})" + "UNION ALL".join(
    map(
        _NULL_COUNTS_TEMPLATE.format,
        ["advanced_stints", "basic_stints", "season_stats"],
    )
)

TRADED_PLAYERS = """
SELECT name, year, count(*) AS n_stints, count(DISTINCT team) AS n_teams,
       count(DISTINCT player_id) AS n_player_ids
FROM advanced_stints WHERE name IS NOT NULL GROUP BY name, year HAVING count(*) > 1
"""

FEED_RECONCILIATION = """
WITH stints AS (
    SELECT name, year, minutes_played, true AS advanced FROM advanced_stints
    UNION ALL SELECT name, year, minutes_played, false FROM basic_stints
), sizes AS (
    SELECT name, year,
           count(*) FILTER (advanced) AS advanced_rows,
           count(*) FILTER (NOT advanced) AS basic_rows,
           coalesce(sum(minutes_played) FILTER (advanced), 0)::BIGINT AS advanced_minutes,
           coalesce(sum(minutes_played) FILTER (NOT advanced), 0)::BIGINT AS basic_minutes
    FROM stints WHERE name IS NOT NULL GROUP BY name, year
)
SELECT name, year,
       CASE WHEN basic_rows = 0 THEN 'advanced_only' WHEN advanced_rows = 0 THEN 'basic_only'
            WHEN advanced_rows <> basic_rows THEN 'row_count'
            WHEN advanced_minutes <> basic_minutes THEN 'minutes' END AS issue,
       * EXCLUDE (name, year)
FROM sizes WHERE issue IS NOT NULL
"""

MINUTES_FLOOR_LOSSES = """
SELECT name, year, count(minutes_played) AS n_stints, sum(minutes_played)::BIGINT AS total_minutes,
       avg(minutes_played) AS mean_minutes
FROM basic_stints WHERE name IS NOT NULL AND year BETWEEN 2011 AND 2020
GROUP BY name, year HAVING total_minutes > 500 AND mean_minutes <= 500
"""

ZIP_BY_POSITION = f"""
WITH advanced AS (
    SELECT row_number() OVER (ORDER BY year, name) - 1 AS pos, * FROM ({WEIGHTED_COLLAPSE})
), basic AS (
    SELECT row_number() OVER (ORDER BY year, name) - 1 AS pos, * FROM ({RATE_COLLAPSE_TOTALS})
)
SELECT pos, advanced.name AS advanced_name, advanced.year AS advanced_year, win_shares,
       basic.name AS basic_name, basic.year AS basic_year, points,
       coalesce(advanced.name = basic.name AND advanced.year = basic.year, false) AS aligned
FROM advanced FULL JOIN basic USING (pos)
"""

BOX_SCORE_VIOLATIONS = """
SELECT league_id, year, rule, count(broken) AS n_checked, count(*) FILTER (broken) AS n_broken
FROM (
    SELECT league_id, year,
           field_goals_within_attempts: made_field_goals > attempted_field_goals,
           threes_within_attempts: made_three_point_field_goals > attempted_three_point_field_goals,
           threes_within_field_goals: made_three_point_field_goals > made_field_goals,
           free_throws_within_attempts: made_free_throws > attempted_free_throws,
           points_add_up:
               points - made_free_throws <> 2 * made_field_goals + made_three_point_field_goals,
           starts_within_games: games_started > games_played,
           no_points_without_minutes: sign(points) > sign(minutes_played)
    FROM basic_stints
) UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (league_id, year))))
GROUP BY league_id, year, rule
"""
