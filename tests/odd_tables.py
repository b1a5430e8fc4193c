"""Small edge-case tables for tests. All data, including the corrupted text, is synthetic."""

import json
import random

from starmill.schemas import GENRE_FLAGS, GENRES
from tests.support import BIG_ID, DAY, NAN

START_OF_2021 = 1_609_459_200
START_OF_2025 = 1_735_689_600

USER_IDS = [-7, 0, *range(1, 40), BIG_ID, 2**63 - 1]
MOVIE_IDS = [-5, 0, *range(1, 150), BIG_ID]
RATING_VALUES = [half_stars / 2 for half_stars in range(1, 11)] * 2 + [
    4.0,
    4.5,
    5.0,
] * 5
EDGE_CASE_RATING_VALUES = [None, NAN, -1.0, 0.0, 3.3, 4.75, 5.5]
TITLES = [
    None,
    "",
    "  Padded (1999)  ",
    "Remake (1950) (2001)",
    "Serial (2006-2007)",
    'A "Quoted", Title\\ (0042)',
    "Two\nLines (2010)",
    "Digits (١٩٩٥) (12345)",
    "Émigré 映画 🎬 (9999)",
]
EDGE_CASE_GENRES = [
    None,
    "",
    "(no genres listed)",
    "|Drama||Drama|",
    "action| Comedy|Warfare",
    "É|😀|ｚ",
]
EDGE_CASE_PAYLOADS = [
    "",
    "null",
    "[1, 2]",
    '{"total_ratings": 3, "rating_std": 0.5',
    '{"total_ratings": 3} trailing',
    '{"total_ratings": 3}, "rating_std": 1',
    '{"total_ratings": 3}, {"total_ratings": 4}',
    '{"total_ratings": "3", "rating_std": "NaN", "title": 5, "release_year": 1999.5}',
    '{"total_ratings": 1.0, "rating_std": NaN, "avg_rating_given": NaN, "title": "a\\n\\u00e9"}',
    '{ "extra" : {"total_ratings": 9}, "total_ratings" : 1, "rating_std" : null, "genre_war": 2 }',
    '{"avg_rating_received": true, "avg_rating_given": 7, "days_since_last_rating": -1}',
]
EDGE_CASE_RATING_RECORDS = [
    "",
    " ",
    ",,,",
    '"1","2","3.5","4"',
    'NA,null,NaN,""',
    "1,2,3",
    "1,2,3.0,4,",
    "1,2,four,4",
    "1,2,4f,4",
    "1,2,Infinity,4",
    '1,2,"4,5",4',
    "1.0,2,3,4",
    "1,2,3,2021-03-13",
    "9223372036854775807,-3,-1,0",
    "9223372036854775808,2,3,4",
]
EDGE_CASE_TEXT_FIELDS = [
    "plain",
    "",
    "NA",
    '"null"',
    " padded ",
    '"with, comma (1999)"',
    '"a ""quote"", and \\"',
    '"line\nbreak"',
    '"three\n\n""lines"",\r\n1,2,3"',
    '"\n"',
    "#hash é 🎬",
]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all input tables, skewed so user 1 and movie 1 each have about a third of the rows."""
    rng = random.Random(11)

    def random_user_id():
        return 1 if rng.random() < 1 / 3 else rng.choice([None, *USER_IDS])

    def random_movie_id():
        return (
            1
            if rng.random() < 1 / 3
            else rng.choice([None, *rng.choice([MOVIE_IDS[:25], MOVIE_IDS])])
        )

    def random_rating():
        return rng.choice(RATING_VALUES + EDGE_CASE_RATING_VALUES)

    def random_historical_ts():
        if rng.random() < 0.04:
            return rng.choice([None, 0, -1, -DAY - 1, 1_704_067_199, 1_704_067_200])
        burst_start = START_OF_2021 + rng.randrange(100) * 14 * DAY
        return burst_start + rng.choice(
            [0, 1, 2, 1_800, 1_801, 3_601, DAY - 1, DAY, 29 * DAY]
        )

    def random_recent_ts():
        return START_OF_2025 + rng.randrange(120) * 1_800 + rng.randrange(2)

    def random_title_and_genres():
        if rng.random() < 0.25:
            return rng.choice(TITLES), rng.choice(EDGE_CASE_GENRES)
        genres = rng.sample(GENRES[::3], rng.randint(1, 3))
        return f"Film ({rng.randint(1960, 2024)})", "|".join(genres)

    def random_event(event_id):
        received_ts = random_recent_ts()
        delay = rng.choice([None, -1, 0, 0, 0, 1_800, 3_600, DAY, DAY + 1])
        ts = None if delay is None else received_ts - delay
        return (
            event_id,
            random_user_id(),
            random_movie_id(),
            random_rating(),
            ts,
            received_ts,
        )

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 30
        rng.shuffle(rows)
        return rows

    ratings = [
        (random_user_id(), random_movie_id(), random_rating(), random_historical_ts())
        for _ in range(2_000)
    ]
    ratings += [(u, m, 4.0, 7) for u in range(100, 104) for m in range(30, 42)]
    ratings += [(104, m, 3.3, 7) for m in range(34, 46)] + [
        (105, m, 4.0, 7) for m in range(30, 54)
    ]
    ratings += [
        (u, m, random_rating(), random_historical_ts())
        for u in range(2, 13)
        for m in range(2, 13)
        if u != m
    ]
    ratings += [(200, 500, 4.0, 1), (201, 500, None, None), (202, 501, NAN, 3)]
    tag_values = [
        None,
        "",
        " ",
        "NA",
        " Noir ",
        "noir",
        "NOIR",
        "ÉTÉ",
        "été",
        "\ttab",
        "😀",
        "ｚ",
        "a",
    ]
    return {
        "ratings": add_duplicates(ratings),
        "movies": [
            (m, *random_title_and_genres())
            for m in [*MOVIE_IDS[:120], BIG_ID, 700, 701]
        ],
        "tags": add_duplicates(
            [
                (
                    random_user_id(),
                    random_movie_id(),
                    rng.choice(tag_values),
                    random_historical_ts(),
                )
                for _ in range(400)
            ]
        ),
        "rating_feed": add_duplicates(
            [random_event(event_id) for event_id in range(600)]
        ),
        "feature_requests": [
            (i, random_user_id(), random_movie_id(), random_recent_ts())
            for i in range(400)
        ],
        "movie_edits": [
            (
                i,
                random_movie_id(),
                *random_title_and_genres(),
                START_OF_2025 + rng.randrange(4),
            )
            for i in range(80)
        ],
        "online_store": _generate_store_entries(rng),
        **_generate_csv_archives(rng),
    }


def _generate_store_entries(rng: random.Random) -> list[tuple]:
    def build_payload(record: dict) -> str:
        record |= {
            "rating_std": rng.choice([0.0, 0.7]),
            "total_ratings": rng.choice([1, 7.0]),
        }
        return (
            rng.choice(EDGE_CASE_PAYLOADS) if rng.random() < 0.4 else json.dumps(record)
        )

    entries = {
        key: '{"total_ratings": 2}'
        for key in ("user:01", "user:", "User:2", "userlist:2")
    }
    for user_id in [*USER_IDS[::2], 999]:
        activity_features = {
            "days_since_last_rating": rng.randrange(90) * 1.0,
            "activity_span_days": 4,
        }
        entries[f"user:{user_id}"] = build_payload(
            {"user_id": user_id, "avg_rating_given": 3.5, **activity_features}
        )
    for movie_id in [*MOVIE_IDS[::2], 500, 999]:
        genre_flags = {flag: rng.randrange(2) for flag in GENRE_FLAGS}
        record = {
            "movie_id": movie_id,
            "avg_rating_received": 4.0,
            "title": rng.choice(TITLES),
        }
        entries[f"movie:{movie_id}"] = build_payload(
            {**record, "release_year": 1999, **genre_flags}
        )
    return list(entries.items())


def _generate_csv_archives(rng: random.Random) -> dict[str, list[tuple]]:
    def build_archive(header: str, records: list[str]) -> list[tuple]:
        rng.shuffle(records)
        files = {"b.csv": records[::2], "a.csv": records[1::2]}
        rows = [
            (name, text) for name, texts in files.items() for text in [header, *texts]
        ]
        return [(3 * i + 1, *row) for i, row in enumerate(rows)]

    def random_int():
        return rng.randrange(12)

    ratings = [
        f"{random_int()},{random_int()},{rng.choice(RATING_VALUES)},{random_int() * 50_000}"
        for _ in range(150)
    ]
    movies = [
        f"{random_int()},{text},{rng.choice(GENRES)}"
        for text in EDGE_CASE_TEXT_FIELDS * 2
    ]
    movies += [
        "",
        "5,no genres",
        "5,a,b,c",
        'id5,"bad\nid",War',
        "NA,No id,War",
        '"7",Quoted,',
    ]
    tags = [
        f"{random_int()},{random_int()},{text},{random_int()}"
        for text in EDGE_CASE_TEXT_FIELDS
    ]
    tags += ["", "1,2,short", 'null,NA,"kept\ntag",', '1,2,"bad,\ntime",noon']
    return {
        "ratings_csv": build_archive(
            "userId,movieId,rating,timestamp", ratings + EDGE_CASE_RATING_RECORDS
        ),
        "movies_csv": build_archive("movieId,title,genres", movies),
        "tags_csv": build_archive("userId,movieId,tag,timestamp", tags),
    }
