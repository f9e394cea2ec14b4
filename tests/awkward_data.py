"""Small synthetic test tables covering the dirty data and edge cases that the jobs must handle."""

from __future__ import annotations

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tastevote.functions.attributes import GENRE_FLAGS
from tastevote.sources.tables import SCHEMAS

USERS = [-(2**63), -7, 0, 2**31, 2**53 + 1, 2**63 - 1, *range(1, 75)]
MOVIES = [-(2**63), -3, 0, 2**40, 2**63 - 1, *range(8, 288, 8)]
HOT_USER, HOT_MOVIE = 1, 8
# The feeds span a daylight saving time transition in Los Angeles.
FEED_START = dt.datetime(2025, 3, 7)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
}
_VALID_RATINGS = [1.0, 2.0, 3.0, 3.5, 3.999, 4.0, 4.0, 4.5, 5.0, 5.0]
_INVALID_RATINGS = [None, math.nan, math.inf, 0.0, 0.999, 5.001, -4.0]
_DAY = dt.timedelta(days=1)


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from `rows` using the schema of table `name`."""
    fields = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema((column, _ARROW_TYPES[sql_type]) for column, sql_type in fields)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, tables_by_name: dict[str, pa.Table]) -> str:
    folder.mkdir(exist_ok=True)
    for name, arrow_table in tables_by_name.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def tables() -> dict[str, pa.Table]:
    rng = random.Random(7)
    ratings = _generate_ratings(rng)
    events = _generate_events(rng, ratings)
    rows_by_table = {
        "ratings": ratings,
        "users": _generate_users(rng),
        "movies": _generate_movies(rng),
        "movie_content": _generate_content(rng),
        "rating_events": events,
        "score_requests": _requests(rng, events),
        "login_requests": _generate_logins(),
        "survey_answers": _generate_survey_answers(rng),
        "rating_lines": _assign_lines_to_files(_generate_rating_lines(rng)),
        "user_lines": _assign_lines_to_files(_generate_user_lines()),
        "movie_lines": _assign_lines_to_files(
            [line.encode("latin-1") for line in _generate_movie_lines(rng)]
        ),
    }
    return {
        name: table(name, rng.sample(rows, len(rows)))
        for name, rows in rows_by_table.items()
    }


def _random_rating(rng: random.Random) -> float | None:
    return rng.choice(_INVALID_RATINGS if rng.random() < 0.05 else _VALID_RATINGS)


def _generate_ratings(rng: random.Random) -> list[tuple]:
    pairs = [
        (user, movie)
        for user in USERS
        for movie in rng.sample(MOVIES[:-3], rng.choice([2, 19, 21, 24, 33]))
    ]
    pairs += [(user, HOT_MOVIE) for user in USERS] + [
        (user, 999) for user in USERS[:30]
    ]
    pairs += [(500, movie) for movie in MOVIES[:25]] + [
        (user, MOVIES[-3]) for user in USERS[:9]
    ]
    chain_pairs = [
        (600 + step, 700 + (step + offset) * 7 % 13)
        for step in range(12)
        for offset in (0, 1)
    ]
    pairs += chain_pairs + [(800, 900)]
    pairs += [(HOT_USER, rng.choice(MOVIES[:-3])) for _ in range(len(pairs) // 2)]
    # Use a few timestamps within a second of a month boundary to create ties and test time zone handling.
    timestamps = [
        1704067199,
        1704067200,
        1706745600,
        1711929599,
        1719792000,
        1733011199,
    ]
    rows = [
        (*pair, _random_rating(rng), rng.choice(timestamps))
        for pair in rng.sample(pairs, len(pairs))
    ]
    source_user = max(
        USERS[6:],
        key=lambda user: (user != HOT_USER, sum(row[0] == user for row in rows)),
    )
    rows += [
        (duplicate_user, *row[1:])
        for duplicate_user in (501, 502)
        for row in rows
        if row[0] == source_user
    ]
    return [(index**3 - 5000, *row) for index, row in enumerate(rows)]


def _generate_users(rng: random.Random) -> list[tuple]:
    ages = [None, -1, 0, 1, 9, 25, 29, 40, 120, 121]
    genders = ["F", "M", " f ", "m", "", " ", None]
    occupations = ["cook", " Cook", "NURSE", "all", "", None, "élève"]
    return [
        (user, rng.choice(ages), rng.choice(genders), rng.choice(occupations), "00420")
        for user in [*USERS, 777]
    ]


def _generate_genre_flags(rng: random.Random) -> list:
    return rng.choices([0, 1, None, 2], [16, 3, 1, 1], k=len(GENRE_FLAGS))


def _generate_movies(rng: random.Random) -> list[tuple]:
    titles = [
        None,
        "",
        ' "Café" Nocturne (1990) ',
        "Twice (2001)",
        "Twice (2001)",
        "x" * 500,
    ]
    rows = [
        (movie, rng.choice(titles), "1990", None, None, *_generate_genre_flags(rng))
        for movie in [*MOVIES[1:], *range(300, 315)]
    ]
    return [*rows, (MOVIES[0], "No Genre", None, None, None, *[0] * len(GENRE_FLAGS))]


def _generate_content(rng: random.Random) -> list[tuple]:
    invalid_vectors = [
        None,
        [],
        [1.0] * 31,
        [1.0] * 33,
        [0.0] * 32,
        *([invalid_value] + [1.0] * 31 for invalid_value in (None, math.nan, math.inf)),
    ]
    vectors = [*invalid_vectors, [1e30] * 32, [1e-30] * 32, [2.0] * 32]
    words = [
        "zoë",
        "ZOË",
        "zoe",
        "naïve",
        "ship",
        "storm",
        "dog",
        "a1b",
        "don't",
        "雨",
        "moon",
        "king",
        "night",
    ]
    texts = [
        None,
        "",
        "12 34 !",
        "solitary",
        "ship storm",
        "STORM, ship.",
        "dog " * 3000 + "moon",
    ]
    movie_ids = rng.sample([*MOVIES[:-1], *range(300, 320)], len(MOVIES) + 19)
    vectors += [[rng.gauss(0, 1) for _ in range(32)] for _ in movie_ids]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in movie_ids]
    return list(zip(movie_ids, texts, vectors))


def _generate_events(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    rows = []
    for event_id in rng.sample(range(5000), 700):
        arrived_at = FEED_START + dt.timedelta(
            minutes=30 * rng.randrange(200), microseconds=rng.choice([0, 0, 1])
        )
        arrival_seconds = int(arrived_at.replace(tzinfo=dt.UTC).timestamp())
        pair = rng.choice([*USERS[:20], 900, 900, 900]), rng.choice(
            [*MOVIES, 1000, 1000, 1000]
        )
        rated_at = arrival_seconds - rng.choice([0, 60, 86399, 86400, 86401, 10**6, -5])
        if rng.random() < 0.15:
            _, *pair, _, stored_rated_at = rng.choice(ratings)
            rated_at = stored_rated_at - rng.choice([0, 1])
        elif rng.random() < 0.2:
            pair = HOT_USER, HOT_MOVIE
        rows.append((event_id, *pair, _random_rating(rng), rated_at, arrived_at))
    return rows + rng.choices(rows, k=100)


def _requests(rng: random.Random, events: list[tuple]) -> list[tuple]:
    microsecond = dt.timedelta(microseconds=1)
    lead_times = [0 * microsecond, -microsecond, _DAY, _DAY + microsecond, _DAY / 3]
    rows = [
        (event[1], event[2], event[5] - rng.choice(lead_times))
        for event in rng.sample(events, 200)
    ]
    rows += [
        (
            rng.choice([*USERS, None, 12345]),
            rng.choice([*MOVIES, None, 54321]),
            FEED_START,
        )
        for _ in range(200)
    ]
    rows += [
        (None, None, FEED_START),
        (None, HOT_MOVIE, FEED_START),
        (HOT_USER, None, FEED_START),
    ]
    return [(index, *row) for index, row in enumerate(rows)]


def _generate_logins() -> list[tuple]:
    raw_user_ids = [
        None,
        "",
        " ",
        "1.0",
        "1 1",
        "1e1",
        "٣",
        " 1",
        "+",
        "--1",
        "1_0",
        "9" * 19,
        "-" + "9" * 30,
        "x" * 900,
    ]
    raw_user_ids += [
        "\t+0001\r\n",
        "\x0b2\x0c",
        "-0",
        "0" * 40 + "3",
        "4\u0085",
        *map(str, USERS),
        *["1"] * 50,
    ]
    return [(index, text, FEED_START) for index, text in enumerate(raw_user_ids)]


def _generate_survey_answers(rng: random.Random) -> list[tuple]:
    valid_answers = [
        "1",
        "5",
        "4",
        "+4",
        "04",
        "4.",
        "4.50",
        " 2\t",
        ".4e1",
        "30E-1",
        "0",
        "-0",
        "0.0",
        "5\n",
    ]
    invalid_answers = [
        None,
        "",
        ".",
        "6",
        "0.5",
        "-1",
        "nan",
        "inf",
        "4,5",
        "4f",
        "4d",
        "0x4",
        "1e",
        "4.5.",
        "٤",
        "4\u0085",
    ]
    respondents = [*range(2000, 2025), *USERS[:8]]
    rows = [
        (
            answer_id,
            rng.choice(respondents),
            rng.choice(MOVIES + [HOT_MOVIE] * 5),
            rng.choice(valid_answers + invalid_answers),
            FEED_START,
        )
        for answer_id in range(900)
    ]
    rows += [
        (1000, 3000, HOT_MOVIE, "0", FEED_START),
        (1001, 3000, HOT_MOVIE, "5", FEED_START),
    ]
    rows += [(1002, 3001, HOT_MOVIE, None, FEED_START)]
    return rows + rng.choices(rows, k=60)


def _generate_rating_lines(rng: random.Random) -> list[str]:
    lines = [
        f"{user}\t{movie}\t{rng.choice(['1', '3.5', '4', '05', '5.00'])}\t{rng.choice([100, 200])}"
        for user in range(1, 34)
        for movie in rng.choices(range(1, 29), k=55)
    ]
    lines += [
        "",
        " ",
        "\r",
        "  \r",
        "\r\r",
        "\t",
        "\t\t\t",
        "1\t2\t3",
        "1\t2\t3\t4\t",
        " 007 \t 2\t4.5 \t 9 \r",
    ]
    lines += [
        f"1\t2\t{rating}\t3"
        for rating in ("", "0", "5.01", "4.", ".4", "+4", "4e0", "NaN", '"4"', "٤")
    ]
    return [
        *lines,
        "1\t2\t3\t4\r\r",
        "1\t2\t3\t4\u0085",
        "-1\t2\t3\t4",
        f"{'9' * 18}\t2\t3\t4",
        f"{'9' * 19}\t2\t3\t4",
    ]


def _generate_user_lines() -> list[str]:
    lines = [f"{user}|{20 + user}|F|cook|0{user}" for user in range(1, 32)]
    corrections = ["1| 007 | m |élève|A1B\r", "2||||", "3|1000|F|x|1", '4|-1|"F|x"|1']
    return [*lines, "", "  ", *corrections, "x|1|F|x|1", "5|1|F|x"]


def _generate_movie_lines(rng: random.Random) -> list[str]:
    def make_line(movie: object, title: str) -> str:
        return "|".join(
            [
                str(movie),
                title,
                "1990",
                "",
                "",
                *rng.choices(["0", "1", " 1 ", "", "2", "01"], k=19),
            ]
        )

    lines = [make_line(movie, f"Café {movie}") for movie in range(1, 28)]
    corrections = [make_line(" 008", '"\xff\x85\xa0') + "\r", make_line(16, "")]
    return [
        *lines,
        *corrections,
        "",
        " ",
        make_line("", "No Id"),
        make_line(3, "Stray|Pipe"),
        "4|Cut Off",
    ]


def _assign_lines_to_files(lines: list) -> list[tuple]:
    return [
        (index * 3, f"part-{4 * index**2 // len(lines) ** 2}", line)
        for index, line in enumerate(lines)
    ]
