"""DuckDB reference queries for the listing streams that have no equivalent batch job."""

from capshare.plans.listings_sql import HTML_PAGE_COUNT, PAGE_QUALITY_AUDIT
from capshare.plans.salaries_sql import SALARY_CAP_SHARE

LEAGUE_PAYROLL = f"""
SELECT league_id, year, count(*) AS n_rows, count(salary) AS n_salaries,
       coalesce(sum(salary), 0)::BIGINT AS payroll, max(salary) AS max_salary,
       avg(salary_prop) AS mean_share
FROM ({SALARY_CAP_SHARE}) GROUP BY league_id, year
"""

CRAWL_HEALTH = f"""
SELECT fetched_at::DATE AS day, count(*) AS n_fetches, count(*) - count(html) AS n_failed,
       count(*) FILTER (n_rows = 0) AS n_without_rows,
       count(html) - count(page_total) AS n_without_pager,
       coalesce(sum(n_rows), 0)::BIGINT AS n_table_rows
FROM salary_pages JOIN ({HTML_PAGE_COUNT}) USING (fetch_id)
LEFT JOIN ({PAGE_QUALITY_AUDIT}) USING (fetch_id)
GROUP BY day
"""
