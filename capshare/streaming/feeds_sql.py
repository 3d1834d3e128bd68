"""DuckDB reference queries for the feed streams that have no equivalent batch job."""

DISTINCT_STINTS = "SELECT DISTINCT * EXCLUDE (landed_at) FROM basic_stints"

FEED_PAIRS = """
SELECT advanced.player_id, advanced.year, advanced.team, basic.year IS NOT NULL AS paired,
       advanced.minutes_played AS advanced_minutes, basic.minutes_played AS basic_minutes,
       (epoch_us(basic.landed_at) - epoch_us(advanced.landed_at)) / 1e6 AS lag_seconds
FROM advanced_stints advanced LEFT JOIN basic_stints basic
     ON advanced.player_id = basic.player_id AND advanced.year = basic.year
     AND advanced.team = basic.team
     AND abs(epoch_us(basic.landed_at) - epoch_us(advanced.landed_at)) <= 604800000000
WHERE advanced.player_id IS NOT NULL AND advanced.team IS NOT NULL
"""
