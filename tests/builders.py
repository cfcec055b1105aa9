"""Builders for small test tables. All matches, names and logs are synthetic, and many are deliberately malformed."""

import math
import random
import sqlite3
from collections.abc import Mapping, Sequence
from contextlib import closing
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from touchline import schemas
from touchline.models.forecasts import MinuteModels
from touchline.session import create_local_dataframe
from touchline.vocabulary import LINEUP_SLOTS, LOG_COLUMNS, MODELLED_SERIES

NAN, INF = math.nan, math.inf
KICK_OFF = datetime(2020, 3, 7, 15, tzinfo=UTC)
MATCH_COUNT_COLUMNS = [
    f"{side}_{kind}_cum_{minute}"
    for side in ("home", "away")
    for kind in ("goal", "corner")
    for minute in (45, 90)
]

_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TEXT = pa.string()
SCHEMAS = {
    "match_details": to_arrow_schema(schemas.MATCHES_SCHEMA),
    "incidents": to_arrow_schema(schemas.LIVE_INCIDENTS_SCHEMA),
    "player_attributes": to_arrow_schema(schemas.RATINGS_SCHEMA).insert(
        0, pa.field("id", _LONG)
    ),
    "players": pa.schema(
        {"id": _LONG, "player_api_id": _LONG, "player_name": _TEXT, "height": _DOUBLE}
    ),
    "teams": to_arrow_schema(schemas.TEAMS_SCHEMA),
    "leagues": pa.schema({"id": _LONG, "country_id": _LONG, "name": _TEXT}),
    "countries": pa.schema({"id": _LONG, "name": _TEXT}),
    "feature_sheets": pa.schema(
        {
            "match_id": _LONG,
            **dict.fromkeys(
                [*MATCH_COUNT_COLUMNS, "home_team_strength", "away_team_strength"],
                _DOUBLE,
            ),
            "home_possession": _TEXT,
            "intercept": _DOUBLE,
            "outcome": _INT,
        }
    ),
    "saved_models": to_arrow_schema(schemas.SAVED_MODELS_SCHEMA),
    "model_draws": to_arrow_schema(schemas.MODEL_DRAWS_SCHEMA),
    "chain_traces": pa.schema(
        {
            "chain_id": _LONG,
            "minute": _INT,
            "parameter": _TEXT,
            "iteration": _INT,
            "value": _DOUBLE,
        }
    ),
    "forecast_log": to_arrow_schema(schemas.FORECAST_LOG_SCHEMA),
    "match_clock": to_arrow_schema(schemas.MATCH_CLOCK_SCHEMA),
}


def table(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[name]))


def write_table(path: Path, name: str, rows: Sequence[Mapping]) -> None:
    """Write rows to a Parquet file with the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[name]), path)


def write_folder(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every table in ``SCHEMAS`` to ``folder`` and return its path. Tables not provided are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def create_sqlite_database(
    path: Path,
    script: str,
    insert_sql: str | None = None,
    rows: Sequence[Sequence] = (),
) -> str:
    """Create a SQLite database from a SQL script, optionally insert rows, and return its path."""
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(script)
        if insert_sql:
            connection.executemany(insert_sql, rows)
        connection.commit()
    return str(path)


def match(
    game_id: int, home: int | None = 10, away: int | None = 20, score=(2, 1), **others
) -> dict:
    """Build a match row for the default country."""
    team_fields = {
        "home_team_api_id": home,
        "away_team_api_id": away,
        "home_team_goal": score[0],
        "away_team_goal": score[1],
    }
    return {
        "id": game_id,
        "country_id": 1729,
        "date": "2015-06-01 00:00:00",
        **team_fields,
        **others,
    }


def make_event(
    game_id: int,
    kind: str,
    team: int | None,
    elapsed: int | None,
    subtype: str | None = None,
    **others,
) -> dict:
    """Build an incident row. ``event_time`` and ``received_at`` default to kick-off."""
    timestamps = {"event_time": KICK_OFF, "received_at": KICK_OFF}
    fields = {
        "id": 1,
        "game_id": game_id,
        "type": kind,
        "subtype1": subtype,
        "team": team,
        "elapsed": elapsed,
    }
    return fields | timestamps | others


def make_rating(player_id: int | None, date: str | None, rating: float | None) -> dict:
    """Build a player rating snapshot row."""
    return {"id": 1, "player_api_id": player_id, "date": date, "overall_rating": rating}


def one_match_setup(spark: SparkSession) -> tuple[DataFrame, DataFrame, MinuteModels]:
    """Return the live forecast inputs for match 1: the match, its team strengths, and 90 models with random weights."""
    rng = random.Random(2)
    models = MinuteModels.from_rows(
        (
            t,
            [rng.gauss(0, 1) for _ in range(16 * t + 2)],
            [-5.0, 5.0],
            70.0,
            5.0,
            70.0,
            5.0,
        )
        for t in range(1, 91)
    )
    schema = "game_id long, home_team_strength double, away_team_strength double"
    return (
        table(spark, "match_details", [match(1)]),
        create_local_dataframe(spark, [(1, 75.0, None)], schema),
        models,
    )


EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "Łódź ⚽😀",
    "NaN",
    "#",
    "null",
]
_BAD_DATES = [
    None,
    "",
    "soon",
    "2019-02-30",
    "2019-1-5",
    "2019-01-05T00:00:00",
    "2019-01-05 24:00:00",
    "2019-01-05\n",
]
_OPTIONAL_FIELDS = [
    [
        "<subtype> a &amp; b </subtype>",
        "<subtype><![CDATA[<x>]]></subtype>",
        "<subtype>a<b/>c</subtype>",
    ],
    [
        "<coordinates><value>4</value><value>7</value></coordinates>",
        "<coordinates><value/></coordinates>",
    ],
    [
        "",
        "<id>5</id>",
        "<value><id>6</id></value>",
        "<coordinates><value>9</value></coordinates>",
    ],
    [
        "<share><home>54%</home></share>",
        "<share><away>40</away></share><share><home> 60</home></share>",
    ],
]


def _random_date(rng: random.Random) -> str | None:
    day = f"{rng.randint(2016, 2019)}-{rng.choice(['02', '10', '11'])}-{rng.choice(['04', '15', '16'])}"
    time = rng.choice(["", " 00:00:00", " 00:00:00", " 00:30:00", " 15:00:00"])
    return rng.choice(_BAD_DATES) if rng.random() < 0.1 else day + time


def _random_log(rng: random.Random, kind: str, teams: list) -> str | None:
    def make_record() -> str:
        record_id = rng.choice(
            [rng.randint(1, 999)] * 6
            + [" 7 ", "+3", "-4", "", "1.0", "٣", 2**63, "1_0"]
        )
        fields = [
            f"<id>{record_id}</id>",
            f"<team>{rng.choice(teams)}</team>",
            f"<elapsed>{rng.choice([rng.randint(0, 95)] * 9 + [''])}</elapsed>",
            rng.choice(
                [
                    "",
                    f"<{kind}_type>{rng.choice('nnopyyrx')}</{kind}_type>",
                    f"<{kind}_type/>",
                ]
            ),
            *(rng.choice(["", *variants]) for variants in _OPTIONAL_FIELDS),
        ]
        return f"<value>{''.join(rng.sample(fields, len(fields)))}</value>"

    records = "".join(make_record() for _ in range(rng.randint(0, 4)))
    valid_xml = f"<{kind}>{records}</{kind}>"
    edge_cases = [
        None,
        "",
        " \n",
        "rain",
        records,
        f"\n {valid_xml} ",
        f"<{kind} />",
        f'<{kind} a="1">{records}</{kind}>',
    ]
    malformed = [
        valid_xml[:-3],
        f"{valid_xml} end",
        f'<?xml version="1.0"?>{valid_xml}',
        f"<{kind}>{'😀' * 120} & </{kind}>",
        " <a><b></a></b>",
    ]
    return valid_xml if rng.random() < 0.6 else rng.choice(edge_cases + malformed)


def _edge_case_matches(rng: random.Random) -> list[dict]:
    matches = []
    for game_id in [*range(1, 37), -5, 0, 2**62, 2**53 + 1]:
        home, away = (rng.choice([*range(1, 10), None]) for _ in range(2))
        score = [rng.choice([0, 0, 1, 1, 1, 2, 2, 3, 3, None]) for _ in range(2)]
        filled_slots = rng.choice([LINEUP_SLOTS] * 6 + [LINEUP_SLOTS[:11], ()])
        lineup = {
            slot: rng.choice([rng.randint(1, 30)] * 3 + [1, None])
            for slot in filled_slots
        }
        logs = {
            kind: _random_log(rng, kind, [home, away, home, away, 99])
            for kind in LOG_COLUMNS
        }
        country = rng.choice([1729] * 6 + [7, 7, None])
        matches.append(
            match(
                game_id,
                home,
                away,
                score,
                country_id=country,
                date=_random_date(rng),
                **lineup,
                **logs,
            )
        )
    matches[0] |= match(1, 1, 2, (3, 0))
    return matches


def _edge_case_incidents(rng: random.Random, matches: list[dict]) -> list[dict]:
    kinds = [
        *LOG_COLUMNS,
        *LOG_COLUMNS,
        "goal",
        "card",
        "special",
        "Goal",
        "card_y",
        "a.b `c` '\\n${d}",
    ]
    incidents = []
    for _ in range(1_500):
        game = (
            matches[0]
            if rng.random() < 1 / 3
            else rng.choice([*matches[:-8], *matches[-4:], match(404)])
        )
        event_time = datetime(2020, 1, 1, 23, 50, tzinfo=UTC) + timedelta(
            seconds=rng.randint(0, 1_200)
        )
        incidents.append(
            make_event(
                game["id"],
                rng.choice(kinds),
                rng.choice(
                    [game["home_team_api_id"], game["away_team_api_id"]] * 4
                    + [99, None]
                ),
                rng.choice([rng.randint(1, 90)] * 12 + [None, -3, 0, 91, 2**40]),
                rng.choice(
                    [
                        *"nnoopyyyr",
                        "y2",
                        "N",
                        " o",
                        None,
                        None,
                        rng.choice(EDGE_CASE_TEXTS),
                    ]
                ),
                id=rng.randint(1, 60),
                player1=rng.choice([None, rng.randint(1, 30), 2**63 - 1]),
                event_time=event_time,
                received_at=event_time.replace(second=0)
                + timedelta(minutes=rng.choice([0, 1, 1, 5, 3_000])),
            )
        )
    return incidents + incidents[:40]


def _edge_case_traces(rng: random.Random) -> list[dict]:
    chain_specs = {
        1: (400, lambda iteration: rng.gauss(0, 1)),
        2: (450, lambda iteration: rng.gauss(30 * math.exp(-iteration / 25), 1)),
        3: (300, lambda iteration: iteration / 10 + rng.gauss(0, 1)),
        4: (250, lambda iteration: 0.1),
        5: (19, lambda iteration: rng.random()),
        6: (1, lambda iteration: 1.0),
        7: (30, lambda iteration: None),
        8: (333, lambda iteration: 1e4 + rng.gauss(0, 1)),
        9: (112, lambda iteration: 0.5 if iteration < 40 else rng.random()),
        10: (27, lambda iteration: rng.random()),
    }
    traces = [
        {
            "chain_id": chain,
            "minute": max(chain, 2),
            "parameter": name,
            "iteration": iteration,
            "value": value,
        }
        for chain, (length, sample_value) in chain_specs.items()
        for name in (
            ["delta1", "Delta2"]
            if chain == 8
            else ["delta1", "delta2", "home_team_strength"]
        )
        for iteration in range(1, length + 1)
        if rng.random() > 0.02
        for value in [
            (
                sample_value(iteration)
                if rng.random() > 0.03
                else rng.choice([None, NAN, INF])
            )
        ]
    ]
    return traces + traces[150:350]


def _edge_case_forecasts(rng: random.Random, matches: list[dict]) -> list[dict]:
    forecasts = [
        {
            "game_id": rng.choice([*(game["id"] for game in matches), *[1] * 20, 404]),
            "model": rng.choice(["house", "house", "House", "", 'a,"b"\n']),
            "minute": rng.choice([1, 45, 45, 90, 0, 120]),
            "predicted_outcome": rng.choice([-1, 0, 1] * 6 + [None, 2]),
            **{
                f"prob_{name}": rng.choice(
                    [rng.random()] * 40 + [0.0, 1.0, None, NAN, 1.5, -INF]
                )
                for name in ("loss", "draw", "win")
            },
        }
        for _ in range(2_500)
    ]
    certain_loss = {
        "game_id": 1,
        "model": "house",
        "minute": 7,
        "predicted_outcome": -1,
    }
    return [
        *forecasts,
        *forecasts[:50],
        certain_loss | {"prob_loss": 1.0, "prob_draw": 0.0, "prob_win": 0.0},
    ]


def _edge_case_clocks(rng: random.Random, matches: list[dict]) -> list[dict]:
    """Build match clocks that place the 20-minute incident window anywhere from before kick-off to after full time."""
    clocks = []
    for game in [*matches[:25], match(404)]:
        kick_off = datetime(2020, 1, 1, 23, 50, tzinfo=UTC) - timedelta(
            minutes=rng.randint(-10, 120)
        )
        offsets = {
            "kick_off": 0,
            "half_time": rng.choice([52, 40, None]),
            "second_half": rng.choice([66, 55]),
        }
        offsets["full_time"] = rng.choice([118, 100, None])
        timestamps = {
            name: kick_off + timedelta(minutes=minutes)
            for name, minutes in offsets.items()
            if minutes is not None
        }
        clocks.append({"game_id": game["id"], **timestamps})
    return clocks


def make_edge_case_tables(seed: int = 3) -> dict[str, list[dict]]:
    """Generate rows for all tables, with nulls, NaNs, duplicates, extreme ids, edge-case text and one hot key each."""
    rng = random.Random(seed)
    matches = _edge_case_matches(rng)

    def maybe_missing(value: float) -> float | None:
        return rng.choice([value] * 8 + [None, NAN])

    def sample_weights(size: int, std: float) -> list[float]:
        return [rng.gauss(0, std) for _ in range(size)]

    possession_values = [
        "51.2",
        " 48 ",
        "5.12e+01",
        ".5",
        "7.",
        "-3",
        "\t9\n",
        "n/a",
        "51%",
        "51,2",
        "",
        None,
        "1d",
        "NaN",
        "0x10",
    ]
    feature_rows = [
        {
            "match_id": match_id,
            **{
                name: maybe_missing(float(rng.randint(0, 4)))
                for name in MATCH_COUNT_COLUMNS
            },
            "away_corner_cum_45": None,
            "home_team_strength": maybe_missing(round(rng.gauss(70, 5), 1)),
            "away_team_strength": maybe_missing(0.1),
            "home_possession": rng.choice(possession_values),
            "intercept": maybe_missing(1.0),
            "outcome": rng.choice([-1, 0, 1, None]),
        }
        for match_id in range(120)
    ]
    feature_rows[0] |= {
        "home_goal_cum_45": 1.5,
        "home_goal_cum_90": INF,
        "away_goal_cum_45": 2.0**63,
    }
    scaler = {"home_mean": 70.0, "home_scale": 4.0, "away_mean": 68.0}
    return {
        "match_details": matches,
        "incidents": _edge_case_incidents(rng, matches),
        "player_attributes": [
            {
                "id": n,
                "player_api_id": (
                    rng.choice([rng.randint(1, 25)] * 2 + [1]) if n % 40 else None
                ),
                "date": _random_date(rng),
                "overall_rating": maybe_missing(float(rng.randint(50, 90))),
            }
            for n in range(300)
        ],
        "players": [
            {
                "id": n,
                "player_api_id": n,
                "player_name": name,
                "height": maybe_missing(180.5),
            }
            for n, name in enumerate([*EDGE_CASE_TEXTS, None, "Brennan"])
        ],
        "teams": [
            {
                "id": n,
                "team_api_id": n,
                "team_fifa_api_id": [None, 673, 2**53 + 1][n % 3],
                "team_long_name": name,
            }
            for n, name in enumerate(EDGE_CASE_TEXTS[2:], 2)
        ],
        "leagues": [
            {"id": country, "country_id": country, "name": "League"}
            for country in (1729, 7)
        ],
        "countries": [{"id": 1729, "name": None}, {"id": 7, "name": "Seven"}],
        "feature_sheets": feature_rows,
        "saved_models": [
            {
                "minute": t,
                "beta_mean": sample_weights(16 * t + 2, 0.7),
                "delta_mean": [-5.0, t / 20],
                "away_scale": t / 9,
                **scaler,
            }
            for t in (90, 1, 2, 45)
        ],
        "model_draws": [
            {
                "minute": t,
                "draw": 3 * draw,
                "beta": sample_weights(18, 2),
                "delta": [rng.gauss(-6, 1), rng.gauss(4, 1)],
            }
            for t, num_draws in {1: 1, 45: 2, 60: 5, 90: 41}.items()
            for draw in range(num_draws)
        ],
        "chain_traces": _edge_case_traces(rng),
        "forecast_log": _edge_case_forecasts(rng, matches),
        "match_clock": _edge_case_clocks(rng, matches),
    }


class League(NamedTuple):
    """Simulated matches: per-minute counts (matches x 90 x 16), team strengths with missing values, and outcomes."""

    counts: np.ndarray
    strengths: np.ndarray
    outcomes: np.ndarray

    def inputs(self, spark: SparkSession) -> DataFrame:
        """Return the matches as a DataFrame of model inputs; ``game_id`` is the match's array index."""
        rows = [
            (
                game_id,
                [
                    {"minute": t + 1, "series": series, "n": counts[t, series]}
                    for t, series in np.argwhere(counts)
                ],
                *(None if math.isnan(strength) else strength for strength in strengths),
                outcome,
            )
            for game_id, (counts, strengths, outcome) in enumerate(
                zip(*self, strict=True)
            )
        ]
        base_schema = (
            "game_id long, events array<struct<minute: int, series: int, n: long>>"
        )
        return create_local_dataframe(
            spark,
            rows,
            f"{base_schema}, home_team_strength double, away_team_strength double, outcome int",
        )


def simulate_league(num_matches: int, seed: int = 1, minutes: int = 90) -> League:
    """Simulate matches where stronger teams score more and goals decide the outcome. Events stop after ``minutes``."""
    rng = np.random.default_rng(seed)
    strengths = rng.normal(70, 5, (num_matches, 2))
    home = MODELLED_SERIES.index("Home_goal")
    away = MODELLED_SERIES.index("Away_goal")
    rates = np.full((num_matches, 1, len(MODELLED_SERIES)), 2.0)
    rates[:, 0, [home, away]] = 1.4 * np.exp((strengths - strengths[:, ::-1]) / 20)
    rates[:, 0, MODELLED_SERIES.index("Away_card")] = 0
    counts = rng.poisson(rates / minutes * (np.arange(90) < minutes)[:, None])
    strengths[rng.random(strengths.shape) < 0.05] = NAN
    return League(
        counts,
        strengths,
        np.sign(counts[:, :, home].sum(axis=1) - counts[:, :, away].sum(axis=1)),
    )
