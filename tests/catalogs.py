"""Test data builders for film catalogs. All names, addresses and malformed lines are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelmart.sources import tables
from reelmart.sources.tables import Table

TABLES = {
    table.name: table for table in vars(tables).values() if isinstance(table, Table)
}
FEED_START = datetime(2025, 3, 10, tzinfo=UTC)


def write_rows(folder: Path, table_name: str, rows: list[tuple], part: int = 0) -> None:
    """Write the rows as one Parquet part file in the table's directory."""
    table = TABLES[table_name]
    Path(table.path(folder)).mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(table.schema)),
        f"{table.path(folder)}/{part}.parquet",
    )


def write_catalog(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write every table, empty unless rows are given."""
    for table_name in TABLES:
        write_rows(folder, table_name, rows_by_table.get(table_name, []))
    return str(folder)


def film(
    film_id: int,
    score: str | None = "3.0",
    price: str | None = "5.00",
    title: str = "Film",
) -> tuple:
    return (
        film_id,
        title,
        date(2000, 1, 1),
        price and Decimal(price),
        "PG",
        score and Decimal(score),
    )


def film_change(
    change_id: int,
    film_id: int,
    score: str | None,
    op: str = "update",
    late_days: int = 0,
) -> tuple:
    changed_at = FEED_START + timedelta(minutes=change_id)
    values = (None,) * 5 if op == "delete" else film(film_id, score)[1:]
    return (
        change_id,
        film_id,
        op,
        changed_at,
        changed_at + timedelta(days=late_days),
        *values,
    )


def clean_catalog() -> dict[str, list[tuple]]:
    """Return a five-film catalog that passes every assertion and is small enough to verify the marts by hand."""
    return {
        "films": [
            (
                1,
                "Harbor Lights",
                date(1999, 12, 31),
                Decimal("10.00"),
                "PG",
                Decimal("4.5"),
            ),
            (2, "Night's End", date(2000, 1, 1), Decimal("5.01"), "PG", Decimal("4.0")),
            (3, "Salt Road", date(2000, 6, 1), Decimal("7.00"), "R", Decimal("4.0")),
            (4, "Old Mill", date(1985, 3, 2), Decimal("3.00"), "G", Decimal("2.9")),
            (5, "Untitled", date(2010, 1, 1), Decimal("1.00"), "R", Decimal("3.0")),
        ],
        "actors": [(1, "Ada de Vries"), (2, "Bo Lund"), (3, "Bo Lund"), (4, "Solo")],
        "film_actors": [(1, 1), (2, 1), (1, 2), (1, 3), (4, 3)],
        "film_category": [
            (1, 1, "Drama"),
            (2, 1, "drama"),
            (3, 2, "Drama"),
            (4, 2, "War"),
            (5, 3, "War"),
            (6, 4, "Drama"),
        ],
        "users": [(1, "Kim", "Berg", "kim@example.com", date(1990, 1, 1))],
    }


TITLES = [
    "Velmorra's Lantern",
    "velmorra's lantern",
    "",
    "NULL",
    "\\N",
    " Twin\tPeak ",
    "twin peak",
    "Сон",
    "100%\n",
    "𝄞",
]
NAMES = [
    "",
    " ",
    "Solo",
    "Sole",
    "a b c",
    "a  b",
    " lead",
    "Zoë Ng",
    "ZOE NG",
    "Zoe\N{NO-BREAK SPACE}Ng",
    "Al, Jr.",
    "A",
    "𝄞",
    "ab",
    "ba",
    "aab",
]
GENRES = [
    "Drama",
    "drama",
    "Drama ",
    " Noir/Neo",
    "Épopée",
    "сказка",
    "Unspecified",
    "Cloak, Dagger",
    "",
    "Straße",
    "\uffee",
    "𝄞",
]
CERTIFICATES = ["G", "PG", "PG", "PG", "R", "R ", "pg-13", "", None]
SCORES = [
    None,
    *map(
        Decimal,
        [
            "1.0",
            "2.9",
            "3.0",
            "3.9",
            "4.0",
            "4.0",
            "4.0",
            "4.0",
            "4.4",
            "4.5",
            "5.0",
            "-9.9",
        ],
    ),
]
PRICES = [
    None,
    *map(
        Decimal,
        ["0.00", "4.99", "4.99", "4.99", "5.00", "5.50", "7.25", "999.99", "-2.01"],
    ),
]
DAYS = [
    None,
    date(1915, 1, 1),
    date(1989, 12, 31),
    date(1990, 1, 1),
    date(1999, 12, 31),
    *[date(2000, 1, 1)] * 3,
]
NUMBER_TEXTS = [
    *[
        None,
        "",
        " ",
        "4",
        " 3.5 ",
        "+2",
        "0.95",
        "0.949",
        "5.04",
        "5.05",
        "9.95",
        "-0.04",
        "-2.005",
        "0008.50",
    ],
    "999.994",
    "999.995",
    "9" * 60,
    "-" + "9" * 60,
    "3." + "4" * 60,
    "0" * 60 + "4",
    "1e0",
    ".5",
    "4.",
    "3\n",
    "\t3",
    "٣",
]
DATE_TEXTS = [
    None,
    "",
    " 2004-02-29 ",
    "2021-02-29",
    "0001-01-01",
    "0000-01-01",
    "1582-10-10",
    "1987",
    "2020-1-1",
    "2020-01-01 x",
]


def edge_case_catalog(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all tables with nulls, ties, unusual strings, extreme ids, orphaned rows, duplicates and hot keys."""
    rng = Random(seed)
    film_ids = [*range(-2, 110), 2**32 + 1, 2**63 - 1, -(2**63)]
    actor_ids = [*range(-1, 70), 2**40, 2**63 - 1]

    def random_film_id() -> int:
        return (
            1
            if rng.random() < 1 / 3
            else rng.choice([*film_ids[:90], *film_ids[-3:], 500, 501])
        )

    def random_actor_id() -> int:
        return (
            1
            if rng.random() < 1 / 3
            else rng.choice([*actor_ids[:45], *actor_ids[-2:], 900])
        )

    def random_film_values() -> tuple:
        return tuple(map(rng.choice, (TITLES, DAYS, PRICES, CERTIFICATES, SCORES)))

    films = [(film_id, *random_film_values()) for film_id in film_ids]
    costar_chain = [
        (90 + step, 44 + step + offset) for step in range(12) for offset in (-1, 0)
    ]
    shared_casts = [
        (film_id, actor_id)
        for film_id in (103, 104, 105)
        for actor_id in range(60, 63 + (film_id == 105))
    ]
    credits = sorted(
        {
            *costar_chain,
            *shared_casts,
            *((random_film_id(), random_actor_id()) for _ in range(500)),
        }
    )
    return {
        "films": films,
        "actors": [(actor_id, rng.choice(NAMES)) for actor_id in actor_ids],
        "film_actors": credits,
        "film_category": [
            *[
                (
                    category_id,
                    rng.choice([None, *[random_film_id()] * 9]),
                    rng.choice(GENRES),
                )
                for category_id in range(260)
            ],
            (260, None, "Orphaned"),
        ],
        "users": [
            (
                user_id,
                None,
                "Berg",
                rng.choice([None, "", "a@example.com", "A@b@c", "x"]),
                None,
            )
            for user_id in range(9)
        ],
        "film_intake": _generate_film_intake(rng),
        "credit_intake": _generate_credit_intake(rng, credits),
        "film_changes": _generate_changes(
            rng,
            lambda: (random_film_id(),),
            lambda: rng.choice([random_film_values(), films[3][1:]]),
        ),
        "credit_changes": _generate_changes(
            rng, lambda: (random_film_id(), random_actor_id()), tuple
        ),
        "film_snapshots": _snapshots(rng, films, random_film_values),
        "dump_lines": _generate_dump_lines(),
    }


def _generate_film_intake(rng: Random) -> list[tuple]:
    valid_row = ["Film", "2001-02-03", "1.50", "G", "4.2"]
    column_values = [
        [None, "", "𝄞" * 255, "x" * 256],
        DATE_TEXTS,
        NUMBER_TEXTS,
        [None, "é" * 10, "PG" + " " * 9],
        NUMBER_TEXTS,
    ]
    rows = [
        [*valid_row[:i], value, *valid_row[i + 1 :]]
        for i, values in enumerate(column_values)
        for value in values
    ]
    rows += [list(map(rng.choice, column_values)) for _ in range(20)] + [valid_row] * 60
    intake_ids = rng.sample(range(10**12), len(rows))
    return [
        (intake_id, index % 130, FEED_START, *row)
        for index, (intake_id, row) in enumerate(zip(intake_ids, rows, strict=True))
    ]


def _generate_credit_intake(rng: Random, existing_credits: list[tuple]) -> list[tuple]:
    """Generate a chain of batches that each overlap the next, then batches with every kind of constraint violation."""
    rows = [
        (batch_id, 107, batch_id + offset) for batch_id in range(7) for offset in (0, 1)
    ]
    pairs = [(108, actor_id) for actor_id in range(30)] + [
        (None, 1),
        (1, None),
        (500, 1),
        (2, 900),
        *existing_credits[:2],
    ]
    rows += [(rng.randrange(10, 60), *rng.choice(pairs)) for _ in range(110)]
    return [(intake_id, *row) for intake_id, row in enumerate(rows)]


def _generate_changes(rng: Random, key_fn, values_fn) -> list[tuple]:
    """Generate a change feed with duplicates, tied and out-of-order timestamps, an empty day and very late rows."""
    changes = []
    for index in range(300):
        day = rng.choice([day for day in range(20) if day != 11] + [15] * 6)
        changed_at = FEED_START + timedelta(
            days=day, hours=rng.choice([0, 0, 5, 24]), microseconds=-rng.randrange(2)
        )
        delay = timedelta(seconds=rng.choice([-0.5, 1.9, 3600, 3600.5, 9 * 86400]))
        op = rng.choice(["insert", "insert", "update", "update", "delete", "DELETE"])
        changes.append(
            (index**5 - 40, *key_fn(), op, changed_at, changed_at + delay, *values_fn())
        )
    changes += rng.sample(changes, 20) + [changes[5]] * 100
    rng.shuffle(changes)
    return changes


def _snapshots(rng: Random, films: list[tuple], values_fn) -> list[tuple]:
    rows = [
        (
            film_id,
            date(2025, 3, day),
            *(values_fn() if rng.random() < 0.1 else original_values),
        )
        for day, coverage in [(1, 0.9), (2, 0.5), (4, 0.9), (5, 0.92), (9, 0.95)]
        for film_id, *original_values in films
        if rng.random() < coverage
    ]
    return rows + rows[-5:] + [rows[0]] * 100


def _generate_dump_lines() -> list[tuple]:
    films_copy_header = "COPY public.films (price, film_id, shelf, title, release_date, user_rating) FROM stdin;"
    dumps = {
        date(2021, 1, 1): [
            "    stray integer,",
            "CREATE TABLE public.films (",
            "    film_id integer,",
            "    title text,,",
            "    bare",
            "    film_id bigint",
            ");",
            *[
                "    outside text",
                "CREATE TABLE public.gone (",
                "    id bigint",
                ");",
                "DROP TABLE public.films;",
            ],
            films_copy_header,
            *[f"1.50\t{film_id}\tA1\tFilm\t2001-02-03\t4.5" for film_id in range(150)],
            "\\N\t\\N\t\\N\t\\N\t\\N\t\\N",
            "7\t-1\tx\ta\\tb\\\\n\\\\\\n\\r\\x\\\t0001-01-01\t4.50",
            "1\t2\t\t\\\\N\t\\N\t1",
            *[
                f"{price}\t3\t\tBad\t\\N\t1"
                for price in ["1.505", "1000", "1e1", " 1", "", "1,5"]
            ],
            *[
                f"1\t{film_id}\t\tOdd id\t\\N\t1"
                for film_id in [2**63 - 1, 2**63, "1.5", "x"]
            ],
            *[
                "1\t4\t\tBad\t2021-02-29\t1",
                "too\tfew",
                "",
                "-- not a comment here",
                "1\t2\t3\t4\t\\N\t1\t7",
            ],
            *[
                "COPY public.actors (actor_id, actor_name) FROM stdin;",
                "1\tAda",
                "\\.",
                "2\tOutside",
            ],
            *[
                "COPY public.gone (id) FROM stdin;",
                "1",
                "\\.",
                "COPY public.films (title) FROM stdin;",
                "Unclosed",
                "",
            ],
        ],
        date(2022, 1, 1): [
            *[
                "Not a film",
                "CREATE TABLE public.films (",
                "    title text,",
                "    film_id bigint,",
                "    bare date",
            ],
            "CREATE TABLE public.users (",
            "    id bigint",
            ");",
            "COPY public.users (id, email) FROM stdin;",
            "1\t",
            "\\.",
        ],
        date(2023, 1, 1): ["-- no tables"],
    }
    return [
        (line_number * line_number * len(dumps) + offset, dump_date, line)
        for offset, (dump_date, lines) in enumerate(dumps.items())
        for line_number, line in enumerate(lines)
    ]
