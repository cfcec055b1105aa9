"""Declared schemas of the tables that stages hand to each other, and checks of inputs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from touchline.vocabulary import (
    LINEUP_SLOTS,
    LOG_COLUMNS,
    MATCH_MINUTES,
    PROBABILITY_COLUMNS,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_VECTOR = ArrayType(_DOUBLE)


def _build_schema(*inherited: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*inherited, *(StructField(name, kind) for name, kind in columns.items())]
    )


INCIDENTS_SCHEMA = _build_schema(
    id=_LONG,
    type=_TEXT,
    subtype1=_TEXT,
    subtype2=_TEXT,
    player1=_LONG,
    player2=_LONG,
    team=_LONG,
    lon=_LONG,
    lat=_LONG,
    elapsed=_LONG,
    elapsed_plus=_LONG,
    game_id=_LONG,
)

LIVE_INCIDENTS_SCHEMA = _build_schema(
    *INCIDENTS_SCHEMA, event_time=TimestampType(), received_at=TimestampType()
)

MATCHES_SCHEMA = _build_schema(
    id=_LONG,
    country_id=_LONG,
    league_id=_LONG,
    season=_TEXT,
    date=_TEXT,
    home_team_api_id=_LONG,
    away_team_api_id=_LONG,
    home_team_goal=_LONG,
    away_team_goal=_LONG,
    **dict.fromkeys(LINEUP_SLOTS, _LONG),
    **dict.fromkeys(LOG_COLUMNS, _TEXT),
)

MATCH_CLOCK_SCHEMA = _build_schema(
    game_id=_LONG,
    **dict.fromkeys(
        ("kick_off", "half_time", "second_half", "full_time"), TimestampType()
    ),
)

RATINGS_SCHEMA = _build_schema(player_api_id=_LONG, date=_TEXT, overall_rating=_DOUBLE)

TEAMS_SCHEMA = _build_schema(
    id=_LONG,
    team_api_id=_LONG,
    team_fifa_api_id=_LONG,
    team_long_name=_TEXT,
    team_short_name=_TEXT,
)

SAVED_MODELS_SCHEMA = _build_schema(
    minute=_INT,
    beta_mean=_VECTOR,
    delta_mean=_VECTOR,
    home_mean=_DOUBLE,
    home_scale=_DOUBLE,
    away_mean=_DOUBLE,
    away_scale=_DOUBLE,
)

MODEL_DRAWS_SCHEMA = _build_schema(minute=_INT, draw=_INT, beta=_VECTOR, delta=_VECTOR)

FORECAST_LOG_SCHEMA = _build_schema(
    game_id=_LONG,
    model=_TEXT,
    minute=_INT,
    predicted_outcome=_INT,
    **dict.fromkeys(PROBABILITY_COLUMNS, _DOUBLE),
)

PREDICTIONS_SCHEMA = _build_schema(
    game_id=_LONG,
    minute=_INT,
    true_outcome=_INT,
    predicted_outcome=_INT,
    latent=_DOUBLE,
    **dict.fromkeys(PROBABILITY_COLUMNS, _DOUBLE),
)


class MissingTableError(LookupError):
    """A source lacks a table."""


class MissingColumnsError(ValueError):
    """An input lacks columns that a job needs."""


def require_columns(
    table: DataFrame | Iterable[str], required: Iterable[str], label: str
) -> None:
    """Fail, naming all of them, if columns are absent from a table or a list of names. Runs no job."""
    present = set(table.columns if isinstance(table, DataFrame) else table)
    absent = [name for name in required if name not in present]
    if absent:
        raise MissingColumnsError(
            f"required columns missing from {label}: {', '.join(absent)}"
        )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """The named fields of a schema, in the schema's order."""
    wanted = set(names)
    return StructType([field for field in schema if field.name in wanted])


def validate_minutes(minutes: Iterable[int]) -> list[int]:
    """Distinct match minutes in ascending order; fails if there is none or one is off the clock."""
    ordered = sorted({int(minute) for minute in minutes})
    if not ordered or ordered[0] < 1 or ordered[-1] > MATCH_MINUTES:
        raise ValueError(f"expected minutes within 1..{MATCH_MINUTES}, got {ordered}")
    return ordered
