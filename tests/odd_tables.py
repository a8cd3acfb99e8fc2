"""Small movie-rating tables covering edge cases. All data, including malformed lines, is synthetic."""

from __future__ import annotations

import datetime as dt
import random

CUTOFF = 1_514_764_800
DECEMBER = 1_575_158_400
DAY = 86_400
LOWEST, HIGHEST = -(2**63), 2**63 - 1

USERS = [LOWEST, -7, 0, 3_000_000_000, HIGHEST, *range(1, 26)]
MOVIES = [LOWEST, -3, 0, 2**40, HIGHEST, *range(100, 175)]
HOT_USER, HOT_MOVIE, SEEN_IT_ALL = 1, 100, 2
NEW_RELEASES = [200, 201, 202, 203]
UNRATED = list(range(300, 312))
UNLISTED = [101, 203]

_GENRES = [
    "Drama",
    "drama ",
    "Farce|Drama",
    " FARCE |drama|",
    "Noir|noir",
    "Épico|Noir",
    "",
    None,
]
_TITLES = [
    'Vlosk, "The" (1994)',
    " Zorn (1999) (2003)  ",
    "Back\\slash (0005)",
    "Twin (2019)",
    "Digits (١٩٩٤)",
    "Line end (1988)\n",
    "No year",
    None,
]
_TAGS = [
    "Funny",
    " funny\t",
    "FUNNY\r\n",
    "é",
    "e\u0301",
    "😀",
    "\uff21",
    "a,b",
    " ",
    "",
    None,
]

_RATING_LINES = [
    "1,2,3.5,4",
    '"1","2","5.0","-4"',
    "-9223372036854775808,9223372036854775807,0.5,007",
    "9223372036854775808,2,3,4",
    "1,2,3.5",
    "1,2,3.5,4,",
    "1,,3.5,4",
    "1,2,NaN,4",
    "1,2,5.5,4",
    "1,2,5.0000001,4",
    "1,2,.5,4",
    "1,2,4.,4",
    "1,2,1e0,4",
    '1,2,"3,5",4',
    "+1,2,3,4",
    " 1,2,3,4",
    "1,2,3,4\r",
    "١,2,3,4",
    "1;2;3;4",
    '1,2,3,"4',
    '1,2,3,4"',
    '"1"2,2,3,4',
    "",
    "userId,movieId,rating,timestamp",
]
_MOVIE_LINES = [
    '100,"Say ""Hi"", Vlosk (2000)",A|B',
    "100,Corrected again,A",
    '400,"Ends in a backslash\\",A',
    '401,"Never closed,A',
    '402,Stray"quote,A',
    '403,"",A',
    "404, padded , a ",
    '405,"""",""""""',
    "x,Bad id,A",
    "102,Twin (2019),Drama",
    "movieId,title,genres",
    "",
]
_TAG_LINES = [
    "1,2,null,4",
    "1,2,3.5,4",
    '1,2," a, ""b"" ",4',
    '1,2,"",4',
    "1,2,😀,4",
    "1,2,x",
]


def _random_rating(rng: random.Random) -> float:
    return rng.choice([0.5, 1.0, 2.0, 2.25, 3.0, 3.5, 4.0, 4.0, 4.5, 5.0])


def _make_invalid_ratings(user: int, rated_at: int) -> list[tuple]:
    null_rows = [
        (None, HOT_MOVIE, 3.0, rated_at),
        (user, None, 3.0, rated_at),
        (user, HOT_MOVIE, 3.0, None),
    ]
    return null_rows + [
        (user, HOT_MOVIE, rating, rated_at)
        for rating in (None, 0.0, -1.0, 5.5, float("nan"))
    ]


def ratings(rng: random.Random) -> list[tuple]:
    def random_timestamp() -> int:
        return rng.choice([CUTOFF, CUTOFF - 1, *rng.sample(range(10**9, DECEMBER), 6)])

    rows = [(SEEN_IT_ALL, movie, _random_rating(rng), CUTOFF - DAY) for movie in MOVIES]
    for user in USERS:
        for movie in rng.choices(MOVIES[:50], k=rng.choice([3, 19, 20, 35, 60])):
            rows.append((user, movie, _random_rating(rng), random_timestamp()))
        rows.append((user, rng.choice(NEW_RELEASES), _random_rating(rng), CUTOFF + DAY))
    rows += [(50, movie, 4.5, CUTOFF + 5) for movie in [*MOVIES[:20], *NEW_RELEASES]]
    rows += [(51, 999, 2.0, 5)] * 20 + [
        (51, HOT_MOVIE, 4.0, CUTOFF),
        (52, HOT_MOVIE, None, 5),
    ]
    rows += [(3, 120, 1.0, ts) for ts in (LOWEST, -1, HIGHEST)] + [
        (3, 120, 2.0, HIGHEST)
    ]
    rows += _make_invalid_ratings(4, DECEMBER) * 3 + [(None, HOT_MOVIE, 3.0, 5)] * 25
    rows += [(HOT_USER, HOT_MOVIE, 4.0, CUTOFF - DAY)] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def feed(rng: random.Random) -> list[tuple]:
    rows = [
        (
            user,
            rng.choice([*MOVIES, 500]),
            _random_rating(rng),
            DECEMBER + rng.randrange(-2, 12) * DAY,
        )
        for user in rng.choices([*USERS, *[60, 61, 62] * 4], k=400)
    ]
    rows += [
        (HOT_USER, HOT_MOVIE, rating, ts)
        for rating in (3.0, 4.0)
        for ts in (-1, CUTOFF - DAY)
    ] * 2
    rows += _make_invalid_ratings(60, DECEMBER)
    start = dt.datetime.fromtimestamp(DECEMBER, dt.UTC)
    events = [
        (
            event_id,
            *row,
            start + dt.timedelta(rng.randrange(13), 0, rng.choice([-1, 0, 1])),
        )
        for event_id, row in zip(
            [LOWEST, HIGHEST, *range(len(rows) - 2)], rows, strict=True
        )
    ]
    events += rng.choices(events, k=40) + [events[5]] * 200
    return rng.sample(events, len(events))


def _make_line_rows(**lines_by_file: list[str]) -> list[tuple]:
    file_lines = [
        (name, line) for name, lines in lines_by_file.items() for line in lines
    ]
    return [(3 * index - 10, *line) for index, line in enumerate(file_lines)][::-1]


def _make_factor_rows(rng: random.Random, ids: list[int]) -> list[tuple]:
    vectors = [
        [0.0] * 10,
        *([rng.random() ** 2 * 1.7 for _ in range(10)] for _ in ids[::2]),
    ]
    return [(ids[0], vectors[0]), *((id_, rng.choice(vectors)) for id_ in ids[1:])]


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    catalog_ids = [
        m for m in [*MOVIES, *NEW_RELEASES, *UNRATED] if m not in [*UNLISTED, 102]
    ]
    tag_users = [*USERS[:9], 77, None]
    tag_movies = [*MOVIES[:7], None]
    header = "userId,movieId,rating,timestamp"
    return {
        "ratings": ratings(rng),
        "movies": [
            (102, "Twin (2019)", "Drama"),
            *(
                (movie, rng.choice(_TITLES), rng.choice(_GENRES))
                for movie in catalog_ids
            ),
        ],
        "movie_tags": [
            (
                rng.choice(tag_users),
                rng.choice(tag_movies),
                rng.choice(_TAGS),
                rng.choice([1, None]),
            )
            for _ in range(300)
        ],
        "rating_feed": feed(rng),
        "rating_lines": _make_line_rows(
            dirty=[header, *_RATING_LINES, *_RATING_LINES[:3]],
            clean=[header, "1,2147483648,3,-2147483648"],
            only_header=[header],
            empty_header=["", "1,2,3,4"],
            broken_header=['"userId,movieId', "1,2"],
        ),
        "movie_lines": _make_line_rows(
            dirty=["movieId,title,genres", *_MOVIE_LINES], odd=['"a,b",', "1,"]
        ),
        "tag_lines": _make_line_rows(
            tags=[
                "userId,movieId,tag,timestamp",
                *_TAG_LINES,
                '1,2,"' + 'x""' * 20_000 + '",4',
            ]
        ),
        "user_factors": _make_factor_rows(rng, [*USERS[:22], 90]),
        "movie_factors": _make_factor_rows(rng, MOVIES[:60]),
    }
