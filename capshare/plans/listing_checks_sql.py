"""DuckDB reference queries for `listing_checks`."""

from capshare.functions.text_sql import NAME_KEY
from capshare.plans.listings_sql import PAGE_MANIFEST, SALARY_TABLE
from capshare.plans.salaries_sql import CLEAN_SALARY_ROWS, SALARY_CAP_SHARE

LISTING_EDITION_CHANGES = f"""
WITH editions AS (
    SELECT *, false AS is_final FROM ({CLEAN_SALARY_ROWS}) WHERE year BETWEEN 2011 AND 2020
    UNION ALL SELECT *, true FROM ({SALARY_TABLE})
), listings AS (
    SELECT league_id, year, bool_and(is_final IS NOT NULL) AS is_complete FROM ({PAGE_MANIFEST})
    LEFT JOIN (FROM editions WHERE is_final) USING (league_id, year, page) GROUP BY 1, 2
)
SELECT league_id, year, {NAME_KEY.format("name")} AS name_key,
       CASE WHEN bool_and(is_final) THEN 'added'
            WHEN NOT bool_or(is_final) THEN if(bool_or(is_complete), 'removed', 'unknown')
            WHEN sum(salary) FILTER (NOT is_final) IS DISTINCT FROM sum(salary) FILTER (is_final)
            THEN 'changed' END AS change,
       (sum(salary) FILTER (NOT is_final))::BIGINT AS preseason_salary,
       (sum(salary) FILTER (is_final))::BIGINT AS final_salary
FROM editions LEFT JOIN listings USING (league_id, year)
WHERE name IS NOT NULL GROUP BY 1, 2, 3 HAVING change IS NOT NULL
"""

SALARY_VALUE_COUNTS = f"""
SELECT salary, count(*) AS n FROM ({CLEAN_SALARY_ROWS})
WHERE salary IS NOT NULL GROUP BY salary ORDER BY n DESC, salary
"""

LEAGUE_MEDIAN_PAY = f"""
SELECT league_id, year, count(*) AS n, median(salary) AS median_salary,
       median(salary_prop) AS median_share
FROM ({SALARY_CAP_SHARE}) WHERE salary IS NOT NULL GROUP BY league_id, year
"""
