"""DuckDB SQL equivalents of the queries in `updates`."""

from capshare.sources.schemas import STINT_NUMBERS

_NUMBERS = ", ".join(STINT_NUMBERS)
_INVALID_NUMBER_CONDITION = " OR ".join(
    f"(record ->> '{name}') IS NOT NULL AND (json_type(record, '{name}') NOT LIKE '%BIGINT'"
    f" OR try_cast(record ->> '{name}' AS BIGINT) IS NULL)"
    for name in STINT_NUMBERS
)
_TYPED_COLUMNS = ", ".join(
    f"if(status = 'ok', try_cast(record ->> '{name}' AS {dtype}), NULL) AS {name}"
    for name, dtype in [
        ("name", "TEXT"),
        ("team", "TEXT"),
        *((n, "BIGINT") for n in STINT_NUMBERS),
    ]
)

_VALIDATED = f"""
WITH parsed AS (
    SELECT DISTINCT *, if(json_valid(payload), payload, NULL)::JSON AS record FROM stint_updates
), judged AS (
    SELECT *, CASE
        WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN player_id IS NULL OR json_type(record, 'name') IS DISTINCT FROM 'VARCHAR'
             OR json_type(record, 'team') IS DISTINCT FROM 'VARCHAR' THEN 'no_identity'
        WHEN {_INVALID_NUMBER_CONDITION} THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM parsed
)
SELECT update_id, player_id, year, league_id, status, {_TYPED_COLUMNS}, landed_at FROM judged
"""

CHECKED_UPDATES = f"SELECT * EXCLUDE (landed_at) FROM ({_VALIDATED})"

VALID_UPDATES = f"SELECT * FROM ({_VALIDATED}) WHERE status = 'ok'"

LATEST_UPDATES = f"""
SELECT player_id, year, team, update_id, league_id, name, {_NUMBERS},
       count(*) OVER (PARTITION BY player_id, year, team) AS n_versions
FROM ({VALID_UPDATES})
QUALIFY row_number() OVER (PARTITION BY player_id, year, team
                           ORDER BY landed_at DESC, update_id DESC) = 1
"""

CORRECTED_STINTS = f"""
WITH winners AS ({LATEST_UPDATES})
SELECT player_id, name, year, league_id, team, {_NUMBERS}, update_id FROM (
    FROM basic_stints ANTI JOIN winners USING (player_id, year, team)
    UNION ALL BY NAME FROM winners
)
"""
