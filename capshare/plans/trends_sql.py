"""DuckDB SQL equivalents of the exact (non-approximate) queries in `trends`."""

from capshare.plans.profiling_sql import FACET_POINTS

SEASON_RELATIONSHIPS = f"""
WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY plot, year ORDER BY x)
               + (count(*) OVER (PARTITION BY plot, year, x) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY plot, year ORDER BY y)
               + (count(*) OVER (PARTITION BY plot, year, y) - 1) / 2 AS y_rank
    FROM ({FACET_POINTS})
)
SELECT plot, year, count(*) AS n,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS spearman
FROM ranked GROUP BY plot, year
"""

SEASON_SHARE_DRIFT = """
WITH shares AS (
    SELECT year, salary_prop FROM archived_panel WHERE isfinite(salary_prop)
), sides AS (
    SELECT year, salary_prop, 1 AS own FROM shares
    UNION ALL SELECT year + 1, salary_prop, 0 FROM shares
), gaps AS (
    SELECT *, sum(own) OVER up_to / sum(own) OVER season
              - sum(1 - own) OVER up_to / sum(1 - own) OVER season AS gap
    FROM sides
    WINDOW season AS (PARTITION BY year), up_to AS (PARTITION BY year ORDER BY salary_prop)
)
SELECT year, sum(own)::BIGINT AS n, sum(1 - own)::BIGINT AS n_previous, max(abs(gap)) AS distance,
       median(salary_prop) FILTER (own = 1) - median(salary_prop) FILTER (own = 0) AS median_change
FROM gaps GROUP BY year HAVING n > 0 AND n_previous > 0
"""

SEASON_SHARE_BOXES = """
WITH boxed AS (
    SELECT year, salary_prop AS share,
           quantile_cont(salary_prop, 0.25) OVER season AS q1,
           quantile_cont(salary_prop, 0.75) OVER season AS q3,
           salary_prop BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM archived_panel WHERE year <> 2020 AND isfinite(salary_prop)
    WINDOW season AS (PARTITION BY year)
)
SELECT year, count(*) AS n, q1, median(share) AS median, q3,
       least(min(share) FILTER (inside), q1) AS whisker_lo,
       greatest(max(share) FILTER (inside), q3) AS whisker_hi,
       count(*) FILTER (NOT inside) AS n_outliers
FROM boxed GROUP BY year, q1, q3
"""
