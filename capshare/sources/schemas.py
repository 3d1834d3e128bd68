"""Schemas for the input tables and the panel."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Measure columns of the advanced feed, in schema order.
MEASURES = (
    "player_efficiency_rating",
    "true_shooting_percentage",
    "three_point_attempt_rate",
    "free_throw_attempt_rate",
    "offensive_rebound_percentage",
    "defensive_rebound_percentage",
    "total_rebound_percentage",
    "assist_percentage",
    "steal_percentage",
    "block_percentage",
    "turnover_percentage",
    "usage_percentage",
    "offensive_win_shares",
    "defensive_win_shares",
    "win_shares",
    "win_shares_per_48_minutes",
    "offensive_box_plus_minus",
    "defensive_box_plus_minus",
    "box_plus_minus",
    "value_over_replacement_player",
)

# Count columns of the basic feed, in schema order.
COUNTS = (
    "made_field_goals",
    "attempted_field_goals",
    "made_three_point_field_goals",
    "attempted_three_point_field_goals",
    "made_free_throws",
    "attempted_free_throws",
    "offensive_rebounds",
    "defensive_rebounds",
    "assists",
    "steals",
    "blocks",
    "turnovers",
    "personal_fouls",
    "points",
)

PLAYING_TIME = ("games_played", "games_started", "minutes_played")
STINT_NUMBERS = ("age", *PLAYING_TIME, *COUNTS)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT, TIME = StringType(), TimestampNTZType()


def build_schema(**dtypes: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in dtypes.items()])


def _columns_of_type(names: Iterable[str], dtype: DataType) -> dict[str, DataType]:
    return dict.fromkeys(names, dtype)


_STINT_FIELDS = dict(
    player_id=LONG,
    name=TEXT,
    year=INT,
    league_id=LONG,
    team=TEXT,
    positions=ArrayType(TEXT),
)

ADVANCED_STINTS = build_schema(
    **_STINT_FIELDS,
    **_columns_of_type(("age", "games_played", "minutes_played"), LONG),
    **_columns_of_type(MEASURES, DOUBLE),
    landed_at=TIME,
)

BASIC_STINTS = build_schema(
    **_STINT_FIELDS, **_columns_of_type(STINT_NUMBERS, LONG), landed_at=TIME
)

STINT_UPDATES = build_schema(
    update_id=LONG,
    player_id=LONG,
    year=INT,
    league_id=LONG,
    landed_at=TIME,
    payload=TEXT,
)

SALARY_PAGES = build_schema(
    fetch_id=LONG,
    league_id=LONG,
    year=INT,
    page=INT,
    url=TEXT,
    fetched_at=TIME,
    html=TEXT,
)

SALARY_ROWS = build_schema(
    league_id=LONG,
    **_columns_of_type(("year", "page", "row_pos"), INT),
    **_columns_of_type(("rank_text", "name_text", "team_text", "salary_text"), TEXT),
    scraped_at=TIME,
)

NATIVE_NAMES = build_schema(entry_id=LONG, league_id=LONG, year=INT, name=TEXT)

CAP_FILE = build_schema(year=TEXT, cap=TEXT)
CAP_HISTORY = build_schema(line_no=LONG, year=TEXT, cap=TEXT)

PANEL = build_schema(
    name=TEXT,
    **_columns_of_type(MEASURES, DOUBLE),
    minutes_played_total=LONG,
    year=INT,
    **_columns_of_type((*PLAYING_TIME, *COUNTS, "age"), DOUBLE),
    team=TEXT,
    salary=LONG,
    cap=LONG,
    salary_prop=DOUBLE,
)

ARCHIVED_PANEL = StructType([*build_schema(row_id=LONG, league_id=LONG), *PANEL])

PANEL_NUMERIC_COLUMNS = tuple(field.name for field in PANEL if field.dataType != TEXT)
PANEL_PREDICTORS = tuple(
    name
    for name in PANEL_NUMERIC_COLUMNS
    if name not in ("year", "salary", "cap", "salary_prop")
)
