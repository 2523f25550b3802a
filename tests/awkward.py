"""Small edge-case datasets with nulls, ties, duplicates, extreme counts and unusual strings.

All names, IDs and malformed lines are synthetic.
"""

from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from batledger import schemas
from tests.support import make_arrow_table, timestamp_at_day

INT_MAX = 2**31 - 1
PLACEHOLDER_ID = "nobody"
PLAYERS = [f"p{n:02}" for n in range(50)] + [
    "P01",
    "p01 ",
    "",
    "NA",
    'q"t,',
    "é",
    "ｚ",
    "𝒛",
]
YEARS = [1949, 1952, 1953, 1954, 1955, 1956, 1999, 2000, 2001, 2005]
TEAMS = ["A", "B", "C", "a", "A ", "NA"]
LEAGUES = ["AL", "NA", "NL"]
SURNAMES = [
    "Ng",
    "N",
    "Li",
    "Smith",
    "smyth ",
    "Smithe",
    "Smit",
    "Schmidt",
    " ",
    "\t",
    "",
]
SURNAMES += ["Peña", "Pen\u0303a", "Pena", "王", "王小明"]
SURNAMES += ["Vandersloot-Meyer", "Vanderslot-Meyer", "vandersloot-meyers"]


def write_datasets(output_dir: Path, empty: bool = False) -> str:
    """Write every dataset to `output_dir`, with no rows if `empty`, and return the path."""
    rng = Random(7)
    datasets = {
        "batting_stints": (schemas.STINT_RECORD_SCHEMA, _make_records(rng)),
        "player_batting_by_year": (schemas.BATTING_SCHEMA, _make_seasons(rng)),
        "player_info": (
            schemas.BIOGRAPHY_SCHEMA,
            [_make_biography(rng, p) for p in [*PLAYERS[4:], "x"]],
        ),
        "batting_csv_lines": (
            schemas.CSV_LINE_SCHEMA,
            _make_csv_lines(rng, schemas.BATTING_SCHEMA, _make_random_batting_row),
        ),
        "people_csv_lines": (
            schemas.CSV_LINE_SCHEMA,
            _make_csv_lines(rng, schemas.BIOGRAPHY_SCHEMA, _make_random_biography),
        ),
        "season_patches": (schemas.PATCH_SCHEMA, _make_patches(rng)),
        "team_seasons": (schemas.TEAM_SEASON_SCHEMA, _make_teams(rng)),
        "postseason_series": (schemas.POSTSEASON_SERIES_SCHEMA, _make_series(rng)),
        "franchises": (
            schemas.FRANCHISE_SCHEMA,
            [
                {"franchid": "F1", "franchname": "First"},
                {"franchid": "F2"},
                {"franchid": "idle"},
            ],
        ),
    }
    for name, (schema, rows) in datasets.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(schema, [] if empty else rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _maybe_null(rng, value, null_rate=0.06):
    return None if rng.random() < null_rate else value


def _make_batting_row(rng, playerid, yearid, stint):
    ab = rng.choice([0, 0, 16, 80, 100, 300, 400, 500, 500])
    hits = min(ab, rng.choice([0, 5, 17, 23, ab * 3 // 10, ab * 3 // 10, ab // 3]))
    counts = {name: rng.randrange(4) for name in schemas.COUNTS} | {
        "ab": ab,
        "hits": hits,
    }
    if rng.random() < 0.12:
        for name in rng.sample(schemas.COUNTS, 4):
            counts[name] = rng.choice([-1, INT_MAX, INT_MAX, -INT_MAX - 1])
    return {
        "playerid": playerid,
        "yearid": yearid,
        "stint": stint,
        "teamid": _maybe_null(rng, rng.choice(TEAMS + TEAMS[:1] * 6)),
        "lgid": _maybe_null(rng, rng.choice(LEAGUES)),
        **{name: _maybe_null(rng, count, 0.03) for name, count in counts.items()},
    }


def _make_random_batting_row(rng):
    is_placeholder = rng.random() < 0.33
    playerid = PLACEHOLDER_ID if is_placeholder else rng.choice(PLAYERS)
    stint = rng.randrange(-2, 40) if is_placeholder else rng.choice([1, 1, 2, 5])
    key = (
        _maybe_null(rng, part, 0.03) for part in (playerid, rng.choice(YEARS), stint)
    )
    return _make_batting_row(rng, *key)


def _make_seasons(rng):
    rows = [
        _make_batting_row(rng, playerid, yearid, _maybe_null(rng, 1))
        for playerid in [*PLAYERS, PLACEHOLDER_ID]
        for yearid in YEARS
        if rng.random() < (0.1 if yearid == YEARS[-1] else 0.7)
    ]
    return [*rows, _make_batting_row(rng, "hermit", YEARS[0], 1) | {"teamid": "island"}]


def _make_records(rng):
    rows = [_make_random_batting_row(rng) for _ in range(1200)]
    rows += [_make_batting_row(rng, "drifter", YEARS[0], 1) | {"teamid": None}]
    rows += [
        _make_batting_row(rng, playerid, YEARS[0], 1) | {"teamid": "island"}
        for playerid in ("hermit", "h")
    ]
    rows += rng.sample(rows, 200)
    for record_id, row in enumerate(rows):
        revised_at = timestamp_at_day(rng.choice([0, 6.999, 7, 100, 167, 181, 300]))
        delay = timedelta(days=rng.choice([0, 14, 80]), microseconds=rng.randrange(2))
        rows[record_id] = row | {
            "record_id": record_id,
            "revised_at": revised_at,
            "delivered_at": revised_at + delay,
        }
    return rows + rng.sample(rows, 100)


def _make_biography(rng, playerid):
    choices = {
        "birthyear": [1925] * 12 + [1900, 0, 10000],
        "birthmonth": [2] * 8 + [6, 7, 13],
        "birthday": [28] * 8 + [29, 31, 0],
        "birthcountry": ["Aland", "aland", "unknown", "NA", " "],
        "birthcity": [
            'The "Big", City',
            " lead",
            "trail ",
            "back\\slash",
            "#1",
            "東京",
        ],
        "deathyear": [None, 1899, 2000],
        "deathmonth": [2, 4],
        "deathday": [29, 31],
        "namefirst": ["Al", " al", "Abe", "Ann", "Émile", "E\u0301mile", " "],
        "namelast": SURNAMES,
        "weight": [0.0, 50.0, 180.5, 500.0, 500.5],
        "height": ["72", "6-1", "7", "72 ", "７２"],
        "bats": ["L", "R", "B", " r ", "S"],
        "throws": ["L", "R", "B"],
        "debut": [date(1950, 4, 1), date(2000, 2, 29), date(1500, 1, 1)],
        "finalgame": [date(1950, 4, 1), date(2005, 9, 30)],
        "retroid": [" ", "", *(f"id{n}" for n in range(40))],
        "bbrefid": ["  ", *(f"id{n}" for n in range(40))],
    }
    values = {
        name: _maybe_null(rng, rng.choice(options)) for name, options in choices.items()
    }
    return {"playerid": playerid, **values}


def _make_random_biography(rng):
    return _make_biography(rng, _maybe_null(rng, rng.choice([*PLAYERS[:30], "new"])))


def _make_csv_lines(rng, schema, make_record):
    def format_field(value):
        text = "" if value is None else str(value)
        needs_quotes = '"' in text or "," in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def corrupt_line(line):
        overflow_line = line.replace(",1", ",99999999999", 1)
        header = ",".join(schema.names)
        return rng.choice(
            ["", " ", line[:9], line + ",", '"' + line, overflow_line, header]
        )

    rows = []
    for file_index in range(12):
        records = [make_record(rng) for _ in range(1 + file_index * 4)]
        if file_index % 2 == 0:
            records = [
                row for row in records if row["playerid"] and row.get("yearid", True)
            ]
        for line_no, record in enumerate(records, start=1):
            line = ",".join(format_field(record.get(name)) for name in schema.names)
            rows.append(
                {
                    "line_id": len(rows),
                    "file_name": f"file {file_index}.csv",
                    "line_no": line_no,
                    "delivered_at": timestamp_at_day(file_index % 3 * 30),
                    "raw_line": (
                        corrupt_line(line)
                        if file_index % 2 and rng.random() < 0.2
                        else line
                    ),
                }
            )
    return rows


def _make_patches(rng):
    rows = []
    for patch_id in range(600):
        cell_key = (PLACEHOLDER_ID, 1954, "hits")
        if rng.random() < 0.7:
            stat = rng.choice(["ab", "hits", "sf", "gidp", "HR", "hr ", "stint"])
            cell_key = (
                rng.choice([*PLAYERS[:8], "new"]),
                rng.choice([1953, 1954, 2020]),
                stat,
            )
        written_at = timestamp_at_day(
            rng.choice([200, 201, 271.5, 272, 272.5, 273, 274])
        )
        written_at += timedelta(microseconds=rng.randrange(2))
        rows.append(
            {
                "patch_id": patch_id,
                **{
                    name: _maybe_null(rng, part, 0.03)
                    for name, part in zip(schemas.CELL_KEY, cell_key)
                },
                "new_value": rng.choice([None, 0, 7, 7, 90, INT_MAX]),
                "written_at": written_at,
                "received_at": written_at + timedelta(days=rng.choice([0, 0, 1, 100])),
            }
        )
    return rows + rng.sample(rows, 50)


def _make_teams(rng):
    choices = {
        "lgid": LEAGUES,
        "franchid": ["F1", "F1", "F2", "gone"],
        "team_name": ["Ants", "Bees"],
        "games": [0, 30, 100, 100, INT_MAX],
        "wins": [0, 80, INT_MAX],
        "losses": [0, 70],
        "runs": [0, 5, 9],
        "bpf": [0, -5, 95, 110],
    }
    return [
        {"teamid": teamid, "yearid": yearid}
        | {
            name: _maybe_null(rng, rng.choice(options))
            for name, options in choices.items()
        }
        for teamid in [*TEAMS[:-1], "idle"]
        for yearid in YEARS[1:]
    ]


def _make_series(rng):
    return [
        {
            "yearid": rng.choice(YEARS),
            "round_code": rng.choice(["R1", "FINAL"]),
            "teamidwinner": rng.choice(TEAMS[:3]),
            "teamidloser": _maybe_null(rng, rng.choice(TEAMS[:3]), 0.2),
        }
        for _ in range(150)
    ]
