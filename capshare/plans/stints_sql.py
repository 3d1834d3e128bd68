"""DuckDB SQL equivalents of the queries in `stints`."""

from capshare.functions.text_sql import NAME_KEY
from capshare.sources.schemas import COUNTS, MEASURES

_MEASURES = f"COLUMNS({list(MEASURES)})"
_RATES = (
    f"coalesce(sum(COLUMNS({list(COUNTS)})), 0) / nullif(sum(minutes_played), 0) * 48"
)

WEIGHTED_COLLAPSE = f"""
SELECT name, year,
       coalesce(sum(if(isfinite({_MEASURES}), {_MEASURES} * minutes_played, NULL))
                / nullif(sum(minutes_played), 0), 0),
       coalesce(sum(minutes_played), 0)::BIGINT AS minutes_played_total,
       avg(age) AS age
FROM advanced_stints WHERE name IS NOT NULL GROUP BY name, year
"""

RATE_COLLAPSE = f"""
SELECT name, year, avg(COLUMNS(['games_played', 'games_started', 'minutes_played'])),
       {_RATES}, avg(age) AS age
FROM basic_stints WHERE name IS NOT NULL GROUP BY name, year
"""

RATE_COLLAPSE_TOTALS = f"""
SELECT name, year,
       coalesce(sum(COLUMNS(['age', 'games_played', 'games_started', 'minutes_played'])),
                0)::BIGINT,
       {_RATES}
FROM basic_stints WHERE name IS NOT NULL GROUP BY name, year
"""

SEASON_STATS = f"""
SELECT advanced.* EXCLUDE (age), basic.* EXCLUDE (name, year)
FROM ({WEIGHTED_COLLAPSE}) advanced
JOIN ({RATE_COLLAPSE}) basic ON advanced.name = basic.name AND advanced.year = basic.year
WHERE advanced.year BETWEEN 2011 AND 2020
"""

ORDERED_HEAD = f"""
SELECT (row_number() OVER (ORDER BY year, name) - 1)::INT AS pos,
       name, {NAME_KEY.format("name")} AS name_key,
       year, minutes_played_total, player_efficiency_rating, points
FROM ({SEASON_STATS}) ORDER BY year, name LIMIT 5
"""

SEASON_SCAN = f"""
SELECT * FROM (
    SELECT 'basic' AS feed, * EXCLUDE (landed_at) FROM basic_stints
    UNION ALL BY NAME
    SELECT 'advanced' AS feed, * EXCLUDE (landed_at, {", ".join(MEASURES)}),
           if(isfinite({_MEASURES}), {_MEASURES}, NULL)
    FROM advanced_stints
) WHERE year BETWEEN 2011 AND 2020
"""

STINT_MINUTE_SHARES = """
SELECT player_id, name, year, team, minutes_played,
       if(name IS NULL, NULL,
          coalesce(sum(minutes_played) OVER (PARTITION BY name, year), 0))::BIGINT
           AS minutes_played_total,
       minutes_played / nullif(minutes_played_total, 0) AS proportion,
       if(isfinite(player_efficiency_rating), player_efficiency_rating * proportion, NULL)
           AS weighted_rating
FROM advanced_stints
"""

SHARE_CONCENTRATION = f"""
SELECT name, year, count(*) AS n_stints, coalesce(sum(proportion * proportion), 0) AS concentration
FROM ({STINT_MINUTE_SHARES}) WHERE name IS NOT NULL GROUP BY name, year
"""

CAREER_TO_DATE_RATES = """
SELECT DISTINCT player_id, year, (dense_rank() OVER so_far)::INT AS season_number,
       coalesce(sum(minutes_played) OVER (PARTITION BY player_id, year), 0)::BIGINT
           AS season_minutes,
       coalesce(sum(minutes_played) OVER so_far, 0)::BIGINT AS career_minutes,
       coalesce(sum(points) OVER so_far, 0) / nullif(career_minutes, 0) * 48 AS career_points,
       coalesce(sum(assists) OVER so_far, 0) / nullif(career_minutes, 0) * 48 AS career_assists,
       coalesce(sum(personal_fouls) OVER so_far, 0) / nullif(career_minutes, 0) * 48
           AS career_personal_fouls
FROM basic_stints WHERE player_id IS NOT NULL
WINDOW so_far AS (PARTITION BY player_id ORDER BY year)
"""
