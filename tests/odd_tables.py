"""Small synthetic test tables covering the edge cases that real data may contain."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.sources.tables import SCHEMAS, table_path

NAN = float("nan")
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)

_USER_IDS = [*range(1, 40), -7, 0, 2**40, 2**63 - 1]
_ITEM_IDS = [*range(1, 30), -3, 2**62]
_RATING_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
_EDGE_CASE_RATINGS = [None, NAN, 0.0, 3.7, 2.25, -1.0, 99.0, float("inf")]
# Null, zero, negative, epoch milliseconds, and both sides of the valid range's upper bound and of a year boundary.
_EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -5,
    1_500_000_000_000,
    4_102_444_799,
    4_102_444_800,
    1_577_836_799,
    1_577_836_800,
]

RATING_LINES = [
    "1::2::3.5::100",
    "1::2::3.5::100",
    " 007 :: 8 :: 3.50 :: 9 ",
    "1::2::-1::3",
    "1::2::5.5::3",
    "1::2::0::",
    "::::::",
    "",
    "   ",
    "\t",
    "user::item::rating::ts",
    "1::2::3",
    "1::2::3::4::5",
    "1::2::3::4::",
    "1:::2::3::4",
    "1\t2\t3\t4",
    '"1"::2::3::4',
    "-1::2::3::4",
    "1\t::2::3::4",
    "999999999999999999::2::3::1000000000000000000",
    "1::2::3::4\N{LINE SEPARATOR}",
    *(
        f"1::2::{rating}::4"
        for rating in (
            "NA",
            "NaN",
            "3,5",
            "4.",
            ".5",
            "+4",
            "1e0",
            "\N{FULLWIDTH DIGIT FOUR}",
        )
    ),
]

MOVIE_LINES = [
    '1::"Big" Trip, The (1963)::Drama',
    "2::Part 2: Café (1991)::Comedy",
    "3::short",
    "4::a::b::c",
    "x::a:::b",
    "",
    " 005 :: padded ::Drama ",
    "6::::",
    "7::first (2001)::Drama",
    "7::second (2002)::Drama",
    "20::Film 20 (1990)::Drama|Comedy",
    "900::New (2025)::Space",
    "901",
]


def _random_rating(rng: random.Random, start_ts: int, span_seconds: int) -> tuple:
    def maybe_edge_case(edge_cases, default):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    user_id = maybe_edge_case(
        [None, rng.randrange(1000, 2000)],
        1 if rng.random() < 0.3 else rng.choice(_USER_IDS),
    )
    item_id = maybe_edge_case(
        [None, rng.randrange(1000, 2000)],
        7 if rng.random() < 0.3 else rng.choice(_ITEM_IDS),
    )
    return (
        user_id,
        item_id,
        maybe_edge_case(_EDGE_CASE_RATINGS, rng.choice(_RATING_VALUES)),
        maybe_edge_case(_EDGE_CASE_TIMESTAMPS, start_ts + rng.randrange(span_seconds)),
    )


def _make_line_rows(lines: list[str]) -> list[tuple]:
    return [
        (line_id, f"part {line_id % 3}.dat", line) for line_id, line in enumerate(lines)
    ]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Return edge-case rows by table name. User 1 and item 7 are hot keys; a third of the ratings duplicate one row."""
    rng = random.Random(5)
    start_ts = int(NEW_YEAR.timestamp())
    ratings = [_random_rating(rng, 1_500_000_000, 10**8) for _ in range(800)] + [
        (2, 7, 3.0, 1_550_000_000)
    ] * 400
    ratings += [(3, 3, 1.0, start_ts), (3, 3, 2.0, start_ts), (4, 2**62, 2.0, None)]
    events = [_random_rating(rng, start_ts, 10**6) for _ in range(300)]
    events += [
        (3, 3, 0.5, start_ts),
        (3, 3, 0.0, start_ts),
        (5, 5, 4.0, start_ts + 604_800),
        (5, 5, 4.0, start_ts + 604_801),
    ]
    feed = [
        (i, *event, NEW_YEAR + timedelta(seconds=3600 * i - 0.25))
        for i, event in enumerate(events)
    ]
    feed += rng.sample(feed, 40) + [feed[301]] * 150
    requests = [
        (
            *_random_rating(rng, 0, 1)[:2],
            NEW_YEAR + timedelta(seconds=rng.uniform(0, 10**6)),
        )
        for _ in range(200)
    ]
    requests += [
        (5, 5, NEW_YEAR + timedelta(seconds=0.9)),
        (3, 3, NEW_YEAR + timedelta(seconds=0.9)),
    ]
    movies = [
        (i, f"Film {i} ({1990 + i % 4})", "Drama" if i % 2 else "Drama|Comedy")
        for i in range(8, 26)
    ]
    movies += [
        (1, None, None),
        (2, "", ""),
        (3, "Trailing (1999) ", " Drama |Drama||drama"),
        (4, "Broken\nline (2001)\n", "|"),
        (6, None, "(none)"),
        (7, "Film 8 (1990)", "Space"),
        (500, "Unrated (2000)", "Drama"),
    ]
    for rows in (ratings, feed):
        rng.shuffle(rows)
    return {
        "ratings": ratings,
        "probe_ratings": [_random_rating(rng, 1_500_000_000, 10**8) for _ in range(300)]
        + [(2, 7, 3.0, None)] * 60,
        "movies": movies,
        "rating_lines": _make_line_rows(RATING_LINES),
        "movie_lines": _make_line_rows(MOVIE_LINES),
        "rating_feed": feed,
        "score_requests": [
            (request_id, *request) for request_id, request in enumerate(requests)
        ],
    }


def make_popular_item_rows() -> dict[str, list[tuple]]:
    """Return rows for twelve items with over 2000 ratings each, plus item 13 with exactly 2000.

    Items 11 and 12 tie on rating count, and item 10 is missing from the movies table.
    """
    rating_counts = {
        item_id: 2400 + 40 * min(item_id, 11) for item_id in range(1, 13)
    } | {13: 2000}
    return {
        "ratings": [
            (i % 50, item_id, _RATING_VALUES[i * item_id % 10], i)
            for item_id, n in rating_counts.items()
            for i in range(n)
        ],
        "movies": [
            (item_id, f"Film {item_id} (1990)", "Drama")
            for item_id in rating_counts
            if item_id != 10
        ],
    }


def write_rows(path: Path | str, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table to the folder and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            table_path(str(folder), table_name),
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(folder)
