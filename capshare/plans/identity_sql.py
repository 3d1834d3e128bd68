"""DuckDB reference queries for `identity`."""

from capshare.functions.text_sql import BEFORE_COMMA, NAME_KEY
from capshare.plans.salaries_sql import CLEAN_SALARY_ROWS

_KEY_COLUMNS = (
    f"{NAME_KEY.format('name')} AS name_key, {NAME_KEY.format('team')} AS team_key"
)
_NAME_SOURCE_CTES = f"""
WITH stints AS (SELECT *, {_KEY_COLUMNS} FROM basic_stints WHERE name IS NOT NULL),
     listed AS (SELECT *, {_KEY_COLUMNS} FROM ({CLEAN_SALARY_ROWS}))
"""

NAME_DICTIONARY = f"""
SELECT name, {NAME_KEY.format("name")} AS name_key
FROM (SELECT name FROM basic_stints
      UNION SELECT {BEFORE_COMMA.format("name_text")} FROM salary_rows)
WHERE name IS NOT NULL
"""

UNMATCHED_NAMES = f"""
{_NAME_SOURCE_CTES}
SELECT side, year, name_key, count(*) AS n_rows, min(name) AS example_name FROM (
    SELECT 'stats' AS side, year, name_key, name FROM stints ANTI JOIN listed USING (year, name_key)
    UNION ALL
    SELECT 'salary', year, name_key, name FROM listed ANTI JOIN stints USING (year, name_key)
) WHERE name IS NOT NULL GROUP BY side, year, name_key
"""

NAME_KEY_COLLISIONS = f"""
{_NAME_SOURCE_CTES}, players AS (
    SELECT year, name_key, count(DISTINCT name) AS n_spellings,
           count(DISTINCT player_id) AS n_player_ids,
           (SELECT count(*) FROM listed
            WHERE listed.year = stints.year AND listed.name_key = stints.name_key) AS n_listings
    FROM stints GROUP BY year, name_key
)
SELECT *, n_spellings * n_listings AS n_joined
FROM players WHERE n_spellings > 1 OR n_player_ids > 1 OR n_listings > 1
"""

# DuckDB computes edit distance on bytes, so each pair is first mapped to single-byte characters.
FUZZY_NAME_MATCHES = f"""
WITH unmatched AS (FROM ({UNMATCHED_NAMES}) WHERE name_key <> ''), pairs AS (
    SELECT pay.year, pay.name_key AS salary_key, stats.name_key AS stats_key,
           array_to_string(list_distinct(string_split(pay.name_key || stats.name_key, '')), '')
               AS used,
           array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS bytes
    FROM unmatched pay JOIN unmatched stats ON pay.year = stats.year
    WHERE pay.side = 'salary' AND stats.side = 'stats'
      AND abs(length(pay.name_key) - length(stats.name_key)) <= 2
), measured AS (
    SELECT *, levenshtein(translate(salary_key, used, bytes), translate(stats_key, used, bytes))
                  AS edits
    FROM pairs
)
SELECT year, salary_key, first(stats_key ORDER BY edits, stats_key) AS stats_key,
       min(edits)::INT AS distance, count(*) AS n_candidates
FROM measured WHERE edits <= 2 GROUP BY year, salary_key
"""


def build_player_ids_query(salaries_query: str) -> str:
    return f"""
    WITH stints AS (SELECT *, {_KEY_COLUMNS} FROM basic_stints), candidates AS (
        SELECT listed.league_id, listed.year, page, row_pos,
               list_distinct(list(player_id)) AS by_name,
               list_distinct(list(if(listed.team_key = stints.team_key, player_id, NULL)))
                   AS by_team
        FROM (SELECT *, {_KEY_COLUMNS} FROM ({salaries_query})) listed
        LEFT JOIN stints ON listed.year = stints.year AND listed.name_key = stints.name_key
        GROUP BY 1, 2, 3, 4
    )
    SELECT league_id, year, page, row_pos,
           CASE WHEN len(by_name) = 1 THEN by_name[1] WHEN len(by_team) = 1 THEN by_team[1] END
               AS player_id,
           CASE WHEN len(by_name) = 0 THEN 'none' WHEN len(by_name) = 1 THEN 'name'
                WHEN len(by_team) = 1 THEN 'team' ELSE 'ambiguous' END AS basis,
           len(by_name) AS n_candidates
    FROM candidates
    """


SALARY_PLAYER_IDS = build_player_ids_query(CLEAN_SALARY_ROWS)

PLAYER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT player_id, {NAME_KEY.format("name")} AS name_key
    FROM (SELECT player_id, name FROM advanced_stints
          UNION SELECT player_id, name FROM basic_stints)
    WHERE player_id IS NOT NULL AND name_key <> ''
), links AS (
    SELECT DISTINCT uses.player_id AS reached, other.player_id AS onward
    FROM uses JOIN uses other USING (name_key)
), reach(player_id, reached) AS (
    SELECT reached, onward FROM links
    UNION SELECT player_id, onward FROM reach JOIN links USING (reached)
), members AS (
    SELECT player_id, min(reached) AS cluster_id FROM reach GROUP BY player_id
), sizes AS (
    SELECT cluster_id, count(DISTINCT player_id) AS n_ids, count(DISTINCT name_key) AS n_keys
    FROM members JOIN uses USING (player_id) GROUP BY cluster_id
)
SELECT player_id, cluster_id, n_ids, n_keys FROM members JOIN sizes USING (cluster_id)
"""
