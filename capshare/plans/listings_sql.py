"""DuckDB SQL equivalents of `listings`. Nested tables and nested pagers are not supported."""

from html.entities import name2codepoint

from capshare.functions.text_sql import STRIP_CURRENCY_FORMAT, BEFORE_COMMA

_ENTITIES = {name: code for name, code in name2codepoint.items() if code < 0x100}
_TAG_END_PATTERN = """(?:"[^"]*"|''[^'']*''|[^>])*>"""
_VISIBLE_HTML = "regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g')"


def _html_to_text_sql(html_expr: str) -> str:
    tokens = rf"""regexp_extract_all(
        regexp_replace({html_expr}, '</?[a-zA-Z]{_TAG_END_PATTERN}', '', 'g'), '&#?\w+;|[^&]+|&')"""
    return f"""array_to_string(list_prepend('', list_transform({tokens}, lambda piece: CASE
        WHEN piece LIKE '&#x%;' THEN chr(('0x' || piece[4:-2])::INT)
        WHEN piece LIKE '&#%;' THEN chr(piece[3:-2]::INT)
        WHEN piece LIKE '&%;' THEN coalesce(chr((MAP {_ENTITIES})[piece[2:-2]]), piece)
        ELSE piece END)), '')"""


HTML_TABLE_ROWS = rf"""
WITH pages AS (
    SELECT fetch_id, regexp_split_to_array({_VISIBLE_HTML}, '(?i)<tr\b{_TAG_END_PATTERN}')[2:] AS parts
    FROM salary_pages
), table_rows AS (
    SELECT fetch_id, generate_subscripts(parts, 1) - 1 AS row_pos,
           regexp_replace(unnest(parts), '(?is)</t(r|able)\b.*', '') AS markup
    FROM pages
)
SELECT fetch_id, row_pos::INT AS row_pos,
       list_transform(regexp_split_to_array(markup, '(?i)<t[dh]\b{_TAG_END_PATTERN}')[2:],
                      lambda cell: {_html_to_text_sql("regexp_replace(cell, '(?is)</t[dh]>.*', '')")}) AS cells
FROM table_rows
"""

HTML_PAGE_COUNT = rf"""
WITH found AS (
    SELECT fetch_id, regexp_extract_all({_VISIBLE_HTML},
        '(?s)class="(?:[^"]* )?page-numbers(?: [^"]*)?">(.*?)</(?:div|span)>', 1)[1] AS markup
    FROM salary_pages
), pagers AS (
    SELECT fetch_id, if(markup IS NULL, NULL, {_html_to_text_sql("markup")}) AS pager_text FROM found
)
SELECT fetch_id, pager_text,
       try_cast(regexp_extract(pager_text, '(?:^|of)\s*([0-9]{{1,6}})\s*$', 1) AS INT) AS page_total
FROM pagers
"""

_ROWS_WITH_HEADER = f"""
SELECT *, first_value(cells) OVER (PARTITION BY fetch_id ORDER BY row_pos) AS titles
FROM ({HTML_TABLE_ROWS})
"""

HTML_BIND_HEADER = rf"""
WITH titled AS (
    SELECT fetch_id, row_pos, cells, unnest(titles) AS column_name,
           generate_subscripts(titles, 1) AS place
    FROM ({_ROWS_WITH_HEADER})
)
SELECT fetch_id, row_pos, column_name, cells[place] AS cell_text,
       if(place > 1,
          try_cast(regexp_extract(cells[place], '^\s*([+-]?[0-9]{{1,18}})\s*$', 1) AS BIGINT),
          NULL) AS cell_int
FROM titled QUALIFY place = max(place) OVER (PARTITION BY fetch_id, row_pos, column_name)
"""

PAGE_QUALITY_AUDIT = f"""
SELECT fetch_id, count(row_pos) AS n_rows,
       count(*) FILTER (cells = titles) AS n_header_rows,
       count(*) FILTER (len(cells) < len(titles)) AS n_short,
       count(*) FILTER (len(cells) > len(titles)) AS n_long,
       count(*) FILTER (list_has_all(titles, ['RK', 'NAME', 'SALARY'])) > 0 AS has_required_columns,
       count(*) FILTER (list_unique(titles) < len(titles)) > 0 AS has_repeated_column
FROM salary_pages LEFT JOIN ({_ROWS_WITH_HEADER}) USING (fetch_id)
WHERE html IS NOT NULL GROUP BY fetch_id
"""

PAGE_MANIFEST = f"""
WITH copies AS (
    SELECT league_id, year, page, true AS fetched,
           first(fetch_id ORDER BY fetched_at DESC, fetch_id DESC) FILTER (html IS NOT NULL)
               AS fetch_id
    FROM salary_pages GROUP BY league_id, year, page
), listings AS (
    SELECT league_id, year, coalesce(nullif(max(page_total) FILTER (page = 1), 0), 1) AS n_pages
    FROM copies LEFT JOIN ({HTML_PAGE_COUNT}) USING (fetch_id) GROUP BY league_id, year
), wanted AS (
    SELECT league_id, year, unnest(generate_series(1, n_pages))::INT AS page FROM listings
)
SELECT league_id, year, page,
       printf('https://salaries.example/league/%d/year/%d/', league_id, year)
           || if(page > 1, 'page/' || page, '') AS url,
       fetch_id,
       CASE WHEN fetch_id IS NOT NULL THEN 'stored' WHEN fetched THEN 'failed' ELSE 'missing' END
           AS status
FROM wanted LEFT JOIN copies USING (league_id, year, page)
"""

_CELL_BY_HEADER = "cells[len(titles) + 1 - list_position(list_reverse(titles), '{0}')]"

_FETCHED_SALARIES = f"""
SELECT fetch_id, row_pos, name, team, try_cast(amount AS BIGINT) AS salary FROM (
    SELECT fetch_id, row_pos, {BEFORE_COMMA.format(_CELL_BY_HEADER.format("NAME"))} AS name,
           {_CELL_BY_HEADER.format("TEAM")} AS team, {STRIP_CURRENCY_FORMAT.format(_CELL_BY_HEADER.format("SALARY"))} AS amount
    FROM ({_ROWS_WITH_HEADER})
    WHERE len(cells) = len(titles) AND {_CELL_BY_HEADER.format("RK")} <> 'RK'
) WHERE name IS NOT NULL AND amount SIMILAR TO '[0-9]{{0,15}}'
"""

SALARY_TABLE = f"""
SELECT league_id, year, page, row_pos, name, team, salary
FROM ({PAGE_MANIFEST}) JOIN ({_FETCHED_SALARIES}) USING (fetch_id)
WHERE year BETWEEN 2011 AND 2020
"""

LISTING_CHANGES = f"""
WITH amounts AS (
    SELECT fetch_id, name, sum(salary)::BIGINT AS amount FROM ({_FETCHED_SALARIES}) GROUP BY ALL
), steps AS (
    SELECT fetch_id,
           lag(fetch_id) OVER (PARTITION BY league_id, year, page ORDER BY fetched_at, fetch_id)
               AS previous_fetch_id
    FROM salary_pages WHERE fetch_id IN (SELECT fetch_id FROM amounts)
    QUALIFY previous_fetch_id IS NOT NULL
), earlier AS (
    SELECT steps.*, name, amount AS old_salary, true AS was_listed
    FROM steps JOIN amounts ON amounts.fetch_id = previous_fetch_id
), later AS (
    SELECT steps.*, name, amount AS new_salary, true AS is_listed
    FROM steps JOIN amounts ON amounts.fetch_id = steps.fetch_id
)
SELECT fetch_id, name, previous_fetch_id,
       CASE WHEN was_listed IS NULL THEN 'added' WHEN is_listed IS NULL THEN 'removed'
            WHEN old_salary IS DISTINCT FROM new_salary THEN 'changed' END AS change,
       old_salary, new_salary
FROM earlier FULL JOIN later USING (fetch_id, previous_fetch_id, name) WHERE change IS NOT NULL
"""
