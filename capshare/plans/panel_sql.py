"""DuckDB SQL equivalents of `panel` and `panel_upkeep`."""

from capshare.functions.text_sql import NAME_KEY
from capshare.plans.caps_sql import CAP_TABLE
from capshare.plans.listings_sql import SALARY_TABLE
from capshare.plans.stints_sql import SEASON_STATS
from capshare.plans.updates_sql import CORRECTED_STINTS, VALID_UPDATES
from capshare.sources.schemas import PANEL

_JOINED = f"""
WITH stats AS (SELECT * REPLACE ({NAME_KEY.format("name")} AS name) FROM ({SEASON_STATS})),
     pay AS (SELECT {NAME_KEY.format("name")} AS name, year, team, salary FROM ({SALARY_TABLE})),
     joined AS (
         SELECT *, salary / nullif(cap, 0) AS salary_prop
         FROM stats JOIN pay USING (name, year) LEFT JOIN ({CAP_TABLE}) USING (year)
     )
"""

SALARY_PANEL = (
    f"{_JOINED} SELECT {', '.join(PANEL.names)} FROM joined WHERE minutes_played > 500"
)

PANEL_BUILD_CHECKS = f"""
{_JOINED}, counts AS (
    SELECT season::INT AS year,
           (SELECT count(*) FROM stats WHERE year = season) AS n_stats,
           (SELECT count(*) FROM pay WHERE year = season) AS n_salaries,
           (SELECT count(*) FROM joined WHERE year = season) AS n_joined,
           (SELECT count(*) FROM joined WHERE year = season AND cap IS NULL) AS n_without_cap,
           (SELECT count(*) FROM joined WHERE year = season AND minutes_played > 500) AS n_panel
    FROM generate_series(2011, 2020) seasons(season)
)
SELECT *, (row_number() OVER (ORDER BY n_joined DESC, year))::INT AS frequency_rank FROM counts
"""

REFRESHED_PANEL = f"""
WITH corrected_stints AS ({CORRECTED_STINTS})
SELECT *, year IN (SELECT year FROM ({VALID_UPDATES})) AS refreshed
FROM (WITH basic_stints AS (FROM corrected_stints) FROM ({SALARY_PANEL}))
"""
