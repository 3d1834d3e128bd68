"""DuckDB reference query for `caps`."""

from capshare.functions.text_sql import STRIP_CURRENCY_FORMAT

CAP_TABLE = f"""
WITH trimmed AS (
    SELECT line_no, trim(year, ' ') AS season, {STRIP_CURRENCY_FORMAT.format("cap")} AS amount
    FROM cap_history
), entries AS (
    SELECT line_no, try_cast(left(season, 4) AS INT) + (length(season) > 4)::INT AS year,
           try_cast(amount AS BIGINT) AS cap
    FROM trimmed
    WHERE season SIMILAR TO '[0-9]{{4}}(-[0-9]{{2}})?' AND amount SIMILAR TO '[0-9]{{1,15}}'
    UNION ALL VALUES (NULL, 2019, 101869000), (NULL, 2020, 109140000)
)
SELECT year, first(cap ORDER BY line_no DESC NULLS FIRST) AS cap FROM entries GROUP BY year
"""
