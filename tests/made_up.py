"""Small site datasets for tests. All names, texts and malformed lines are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelrank.schemas import INPUT_TABLES, RECS

NAN, INFINITY = float("nan"), float("inf")
LOWEST, HIGHEST = -(2**63), 2**63 - 1
HOT_USER, HOT_MOVIE = 42, 7
SWAP_TIME = 1_707_955_200

MOVIE_IDS = [*range(1, 61), 0, -5, 2**33, HIGHEST, LOWEST]
MISSING_MOVIE_IDS = [900, 901]
USER_IDS = [*range(1, 40), HOT_USER, 0, -7, 2**35, HIGHEST, LOWEST]
EDGE_CASE_NAMES = ["", " ", "Ann", "ann", "ann ", "🎞reel", "é", "é"]

GENRES = ["Action", "Comedy", "Drama", "Music", "Science", "Tv", "Western"]
GENRE_TEXTS = [
    "Action",
    "Comedy",
    "Drama",
    "Musical",
    "Science Fiction",
    "Sci-Fi",
    "TV Movie",
    "Comédie",
    "War",
]
EDGE_CASE_GENRE_TEXTS = [
    None,
    "",
    "|",
    " ",
    "|Drama",
    "Drama||",
    "drama|DRAMA",
    "Drama\tComedy",
    "雾|Drama\xa0",
]
WORDS = [
    "the",
    "the",
    "the",
    "of",
    "of",
    "a",
    *(f"w{i}" for i in range(40)),
    "Жар",
    "雾鹿",
    "café",
    "½",
]
TAGS = [
    None,
    "",
    " ",
    "noir",
    "Noir",
    " noir",
    "slow burn",
    "a|b",
    "a,b",
    "🎞",
    "ｚ",
    "w1 w1",
    "w2",
    "w3",
]
EDGE_CASE_SCORES = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    -1.0,
    0.0,
    0.25,
    0.2499,
    3.25,
    5.25,
    10.0,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -5,
    2**31 - 1,
    2**31,
    1_700_000_000_000,
    HIGHEST,
    LOWEST,
]
RELEASE_DATE_TEXTS = [
    "March 4, 2003",
    "march 04, 2003",
    "MAY 31, 1999",
    "February 29, 2020",
    "February 29, 2021",
    "October 10, 1582",
    "April 1, 0000",
    "Mar 4, 2003",
    " March 4, 2003",
    "March 4, 2003\n",
    "March 0, 2003",
    "2003-03-04",
    "",
    None,
]
EDGE_CASE_INTEGERS = [
    "",
    "x",
    "1.0",
    "+5",
    "007",
    "-0",
    "٣",
    "1 2",
    "\x7f1",
    "9223372036854775808",
    str(LOWEST),
]
EDGE_CASE_DECIMALS = [
    "NaN",
    "1e3",
    ".5",
    "5.",
    "-0.5",
    "+4",
    "4.5f",
    " 3.25\t",
    "1" + "0" * 400,
]
RATING_MARKER = "MOVIE_RATING_PREFIX:"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
    "recs": pa.list_(pa.struct([("mid", pa.int64()), ("score", pa.float64())])),
}


def write_site(output_dir: Path, **tables: list[tuple]) -> str:
    """Write each input table as Parquet. Omitted tables are written with no rows."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in INPUT_TABLES.items():
        fields = (field.split() for field in ddl.replace(RECS, "recs").split(","))
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type]) for column, data_type in fields
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class EdgeCaseSiteGenerator:
    """Generate random tables with nulls, duplicates, ties, boundary IDs and malformed text.

    The data is skewed: one user, one movie and one group of identical movies each account for
    about a third of their table.
    """

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.names = [*EDGE_CASE_NAMES, *(f"user{i}" for i in range(len(USER_IDS)))]

    def tables(self) -> dict[str, list[tuple]]:
        tables = {name: getattr(self, name)() for name in INPUT_TABLES}
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def movies(self) -> list[tuple]:
        shared_texts = self._movie_texts()
        return [
            (mid, *(shared_texts if mid % 3 == 0 else self._movie_texts()))
            for mid in MOVIE_IDS
        ]

    def ratings(self) -> list[tuple]:
        rows = [
            (self._user(), self._movie(), self._score(), self._time(-400, -300))
            for _ in range(500)
        ]
        return rows + rows[:40]

    def movie_tags(self) -> list[tuple]:
        rows = [
            (self._user(), self._movie(), self._any(TAGS), self._time(-400, 0))
            for _ in range(200)
        ]
        return rows + rows[:20]

    def user_profiles(self) -> list[tuple]:
        genre_choices = [
            *GENRES,
            "Science fiction",
            "Tv movie",
            " Drama",
            "drama",
            "",
            None,
        ]
        return [
            (
                name,
                USER_IDS[i % len(USER_IDS)] if i != 20 else 777,
                self._chance(0.5),
                self._time(-900, 0),
                self._mostly([self._any(genre_choices) for _ in range(i % 4)], [None]),
            )
            for i, name in enumerate(self.names)
        ]

    def rating_events(self) -> list[tuple]:
        def generate_ts(index: int) -> int | None:
            if index < 250:
                return self._mostly(
                    SWAP_TIME - self.random.randrange(1, 10**7), [None, -5]
                )
            return self._time(-30, 30)

        return [
            (3 * i - 50, self._user(), self._movie(), self._score(), generate_ts(i))
            for i in range(330)
        ]

    def api_requests(self) -> list[tuple]:
        endpoints = [
            "guess",
            "wish",
            "hot",
            "most_rated",
            "new",
            "same",
            "info",
            "tag",
            "myrate",
            "stat",
            "mytag",
            "search",
            "genres",
            "rate",
            "newtag",
            "register",
            "pref",
        ] * 4 + [
            "remove_movie",
            "remove_rating",
            "remove_tag",
            "remove_user",
            "remove_user",
        ]
        rows = []
        for i in range(1_100):
            endpoint = self._any(endpoints)
            rows.append(
                (
                    2 * i - 9,
                    SWAP_TIME + self.random.randrange(10**6),
                    endpoint,
                    self._mostly(
                        self._any(self.names),
                        [None, "Aa", "BB", "newcomer", "𝒩ew" * 9],
                        0.3,
                    ),
                    self._mostly(self._user(), [None]),
                    self._mostly(self._movie(), [None]),
                    self._mostly(
                        self._any([1, 3, 6, 25]), [None, 0, -2, 5_000, HIGHEST], 0.2
                    ),
                    self._score(),
                    self._mostly(self._argument(endpoint), [None, ""]),
                )
            )
        without_parameters = enumerate(dict.fromkeys(endpoints), start=5_000)
        return rows + [
            (i, SWAP_TIME, endpoint, "ann") for i, endpoint in without_parameters
        ]

    def import_lines(self) -> list[tuple]:
        lines = [
            ("posters", "1,2"),
            ("ratings", "uid,mid,score,ts"),
            ("tags", ""),
            ("movies", "3" + "^" * 9),
        ]
        for _ in range(80):
            texts = [(text or "").replace("\n", "\r") for text in self._movie_texts()]
            lines.append(
                ("movies", self._line("^", [self._integer(self._movie() // 2), *texts]))
            )
        for _ in range(150):
            uid, mid, ts = (
                self._integer(x) for x in (self._user(), self._movie(), SWAP_TIME)
            )
            lines.append(("tags", self._line(",", [uid, mid, self._any(TAGS[1:]), ts])))
        lines += [("ratings", self._rating_line(",")) for _ in range(300)]
        return [(5 * i, *line) for i, line in enumerate(lines + lines[:30])]

    def server_log(self) -> list[tuple]:
        def generate_line() -> str | None:
            message = self._rating_line("|")
            edge_cases = [
                None,
                "",
                RATING_MARKER,
                RATING_MARKER.lower() + message,
                RATING_MARKER[:-1] + message,
                (RATING_MARKER + message) * 2,
            ]
            return self._mostly(
                f"12:00:00 INFO --- [worker-1] site  :  {RATING_MARKER}{message}",
                edge_cases,
                0.2,
            )

        return [(7 * i, generate_line()) for i in range(400)]

    def movie_neighbors(self) -> list[tuple]:
        def generate_neighbors(src_mid: int) -> list[dict]:
            candidates = [
                mid for mid in MOVIE_IDS + MISSING_MOVIE_IDS if mid != src_mid
            ]
            sampled = self.random.sample(candidates, self._any([0, 2, 30, 60]))
            scores = [0.61, 0.7, 0.7 + 1e-12, 0.8, 0.8, 0.95]
            return [
                {"mid": mid, "score": 0.7 if (mid + src_mid) % 2 else self._any(scores)}
                for mid in sampled
            ]

        return [
            (mid, generate_neighbors(mid))
            for mid in MOVIE_IDS[3:] + MISSING_MOVIE_IDS[:1]
        ]

    def movie_factors(self) -> list[tuple]:
        centers = [self._vector() for _ in range(4)]
        rows = []
        for mid in MOVIE_IDS[2:] + MISSING_MOVIE_IDS:
            perturbed = [
                x + 0.7 * noise for x, noise in zip(centers[mid % 4], self._vector())
            ]
            rows.append(
                (
                    mid,
                    (
                        [0.0] * 60
                        if mid == 10
                        else centers[0] if mid % 3 == 0 else perturbed
                    ),
                )
            )
        return rows

    def user_factors(self) -> list[tuple]:
        return [
            (uid, [0.0] * 60 if uid == 20 else self._vector()) for uid in USER_IDS[12:]
        ]

    def chart_genres(self) -> list[tuple]:
        return [(genre,) for genre in GENRES]

    def _any(self, choices: list):
        return self.random.choice(choices)

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _mostly(self, default, alternatives: list, probability: float = 0.1):
        return self._any(alternatives) if self._chance(probability) else default

    def _user(self) -> int:
        return self._mostly(self._any(USER_IDS), [HOT_USER], 1 / 3)

    def _movie(self) -> int:
        return self._mostly(
            self._any(MOVIE_IDS[1:] + MISSING_MOVIE_IDS), [HOT_MOVIE], 1 / 3
        )

    def _score(self) -> float | None:
        return self._mostly(self.random.randint(1, 10) / 2, EDGE_CASE_SCORES)

    def _time(self, start_day: int, end_day: int) -> int | None:
        return self._mostly(
            SWAP_TIME + 86_400 * self.random.randrange(start_day, end_day, 10),
            EDGE_CASE_TIMESTAMPS,
        )

    def _vector(self) -> list[float]:
        return [self.random.gauss(0, 0.3) for _ in range(60)]

    def _words(self, max_words: int, separator: str = " ") -> str | None:
        text = separator.join(
            self._any(WORDS) for _ in range(self.random.randint(1, max_words))
        )
        return self._mostly(text, [None, "", "?!", text.upper()])

    def _movie_texts(self) -> tuple:
        genres = "|".join(
            self._any(GENRE_TEXTS) for _ in range(self.random.randint(1, 3))
        )
        return (
            self._words(3),
            self._words(50),
            "98 minutes",
            self._any(RELEASE_DATE_TEXTS),
            "2003",
            self._any(["en", None]),
            self._mostly(genres, EDGE_CASE_GENRE_TEXTS, 0.3),
            self._words(4, "|"),
            self._words(1),
        )

    def _argument(self, endpoint: str) -> str | None:
        if endpoint == "search":
            return self._words(4)
        if endpoint == "pref":
            return ",".join(
                self._any([*GENRES, "", "", " Tv"])
                for _ in range(self.random.randint(1, 3))
            )
        if endpoint != "genres":
            return self._any(TAGS)
        word = self._any([*GENRE_TEXTS, "tv", "雾"])
        for _ in range(self.random.randint(0, 3)):
            pos = self.random.randint(0, len(word))
            word = (
                word[:pos]
                + self._any(["", "x", "É", "🎞"])
                + word[pos + self._any([0, 1]) :]
            )
        return word

    def _integer(self, value: int) -> str:
        return self._mostly(str(value), EDGE_CASE_INTEGERS, 0.05)

    def _line(self, separator: str, fields: list[str]) -> str:
        line = separator.join(fields)
        edge_cases = [
            line + "\r",
            f" {line}\t",
            f"{line}{separator}more",
            separator.join(fields[:-1]),
            f'"{line}"',
        ]
        return self._mostly(line, edge_cases, 0.2)

    def _rating_line(self, separator: str) -> str:
        score = self._mostly(str(self.random.randint(1, 10) / 2), EDGE_CASE_DECIMALS)
        uid, mid, ts = (
            self._integer(x) for x in (self._user(), self._movie(), SWAP_TIME)
        )
        return self._line(separator, [uid, mid, score, ts])
