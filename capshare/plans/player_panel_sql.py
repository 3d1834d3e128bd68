"""DuckDB SQL equivalent of the `player_panel` plan."""

from capshare.plans.caps_sql import CAP_TABLE
from capshare.plans.identity_sql import build_player_ids_query
from capshare.plans.listings_sql import SALARY_TABLE
from capshare.plans.stints_sql import SEASON_STATS

_KEYED_BY_PLAYER_ID = "SELECT * REPLACE (player_id AS name) FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM {})"

PLAYER_ID_PANEL = f"""
WITH advanced_records AS ({_KEYED_BY_PLAYER_ID.format("advanced_stints")}),
     basic_records AS ({_KEYED_BY_PLAYER_ID.format("basic_stints")}),
     stats AS (
         WITH advanced_stints AS (FROM advanced_records), basic_stints AS (FROM basic_records)
         SELECT name AS player_id, * EXCLUDE (name) FROM ({SEASON_STATS})
     ),
     salaries AS ({SALARY_TABLE}),
     pay AS (
         SELECT player_id, year, count(*) AS n_listings, max(salary) AS salary
         FROM salaries NATURAL JOIN ({build_player_ids_query("FROM salaries")}) GROUP BY player_id, year
     )
SELECT *, salary / nullif(cap, 0) AS salary_prop
FROM stats JOIN pay USING (player_id, year) LEFT JOIN ({CAP_TABLE}) USING (year)
WHERE minutes_played_total > 500
"""
