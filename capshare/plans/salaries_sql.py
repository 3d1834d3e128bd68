"""DuckDB SQL equivalents of the `salaries` plans."""

from capshare.functions.text_sql import STRIP_CURRENCY_FORMAT, BEFORE_COMMA, NAME_KEY
from capshare.plans.caps_sql import CAP_TABLE

_DATA_ROWS = "SELECT DISTINCT * FROM salary_rows WHERE rank_text IS DISTINCT FROM 'RK'"
_AMOUNT = STRIP_CURRENCY_FORMAT.format("salary_text")

CLEAN_SALARY_ROWS = f"""
SELECT league_id, year, page, row_pos, {BEFORE_COMMA.format("name_text")} AS name,
       team_text AS team, try_cast({_AMOUNT} AS BIGINT) AS salary
FROM ({_DATA_ROWS}) WHERE coalesce({_AMOUNT}, '') SIMILAR TO '[0-9]{{0,15}}'
"""

SALARY_CAP_SHARE = f"""
SELECT *, salary / nullif(cap, 0) AS salary_prop
FROM ({CLEAN_SALARY_ROWS}) LEFT JOIN ({CAP_TABLE}) USING (year)
"""

ROW_POSITION = f"""
SELECT league_id, year, page, row_pos,
       row_number() OVER (PARTITION BY year ORDER BY league_id, page, row_pos) - 1 AS season_pos,
       row_number() OVER (ORDER BY year, league_id, page, row_pos) - 1 AS table_pos
FROM ({_DATA_ROWS})
"""

TEAM_PAYROLL_CONCENTRATION = f"""
SELECT league_id, year, team, count(*) AS n_salaries, sum(salary)::BIGINT AS payroll,
       sum(salary) / nullif(max(cap), 0) AS payroll_prop,
       list_sum(max(salary, 3)) / nullif(sum(salary), 0) AS top_three_share
FROM ({SALARY_CAP_SHARE}) WHERE salary IS NOT NULL AND team <> '' GROUP BY league_id, year, team
"""

SEASON_PAY_INEQUALITY = f"""
WITH ranked AS (
    SELECT year, salary, row_number() OVER (PARTITION BY year ORDER BY salary DESC) AS place,
           count(*) OVER (PARTITION BY year) AS n
    FROM ({CLEAN_SALARY_ROWS}) WHERE salary IS NOT NULL
)
SELECT year, n, sum(salary)::BIGINT AS total_salary,
       sum((n + 1 - 2 * place) * salary::HUGEINT) / nullif(n * sum(salary), 0) AS gini,
       sum(salary) FILTER (place <= ceil(n / 10)) / nullif(sum(salary), 0) AS top_tenth_share
FROM ranked GROUP BY year, n
"""

SALARY_CHANGES = f"""
WITH pay AS (
    SELECT league_id, {NAME_KEY.format("name")} AS name_key, year,
           sum(salary)::BIGINT AS salary, sum(salary) / nullif(max(cap), 0) AS salary_prop
    FROM ({SALARY_CAP_SHARE}) WHERE name IS NOT NULL AND salary IS NOT NULL GROUP BY 1, 2, 3
)
SELECT pay.league_id, pay.name_key, pay.year, pay.salary, earlier.salary AS previous_salary,
       pay.salary_prop, earlier.salary_prop AS previous_prop,
       (pay.salary - earlier.salary) / nullif(earlier.salary, 0) AS growth
FROM pay JOIN pay earlier ON pay.league_id = earlier.league_id
     AND pay.name_key = earlier.name_key AND pay.year = earlier.year + 1
"""
