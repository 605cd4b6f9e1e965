"""Small input tables that cover edge cases.

All rows are synthetic test data, and many are intentionally malformed.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

START_TIME = datetime(2025, 3, 1, 23, 30, tzinfo=UTC)
HUGE_ID = 999_999_999_999_999_999


def timestamp_at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def make_genre_flags(*genres: int) -> list[int]:
    return [int(genre in genres) for genre in range(1, 20)]


def with_sequence_ids(rows: list[tuple], first: int = 1, step: int = 3) -> list[tuple]:
    """Prepend increasing, non-contiguous IDs to the rows and return them in reverse order."""
    return [(first + i * step, *row) for i, row in enumerate(rows)][::-1]


_GENRES = {
    1: (1,),
    2: (1, 19),
    3: (),
    10: (2, 3),
    11: (3,),
    110: (4,),
    500: (5,),
    1699: (19,),
}
MOVIES = [
    (movie_id, None, None, None, None, make_genre_flags(*_GENRES.get(movie_id, ())))
    for movie_id in (*_GENRES, *range(200, 239))
]

RATINGS = [
    (-(2**63), 1, 1, 5, timestamp_at(9)),
    (-7, 2, 1, 3, None),
    (2**63 - 1, 3, 1, 10, timestamp_at(-9000)),
    (2**40, HUGE_ID, 1, 2, timestamp_at(0)),
    (2**40, HUGE_ID, 1, 2, timestamp_at(0)),
    *with_sequence_ids(
        [
            (1, 10, 4, timestamp_at(5)),
            (1, 10, 1, None),
            (1, 10, None, timestamp_at(7)),
            (1, 110, 1, timestamp_at(1)),
            (1, 1699, 0, timestamp_at(1)),
            (2, 3, 0, timestamp_at(1)),
            (2, 2, -4, timestamp_at(1)),
            (4, 3, 0, timestamp_at(1)),
            (-5, 10, 2**31 - 1, timestamp_at(1)),
            (-5, 11, 2**31 - 1, timestamp_at(1)),
            (None, 10, 3, timestamp_at(1)),
            (6, None, 3, timestamp_at(1)),
            (6, 1750, 3, timestamp_at(1)),
            (6, 777, None, timestamp_at(1)),
            (None, None, None, None),
            *[(7, movie_id, 1, timestamp_at(2)) for movie_id in (1, *range(200, 207))],
            *[(8, movie_id, 1, timestamp_at(2)) for movie_id in (10, *range(200, 239))],
        ]
    ),
]

OCCUPATIONS = [(1, "baker"), (2, "café owner"), (3, ""), (5_000_000_000, "baker")]

VIEWERS = with_sequence_ids(
    [
        (1, "30", "M", "baker", None),
        (1, "034", "F", "café owner", "1"),
        (1, "35\n", "F", "baker", "1"),
        (2, "0", "M", "baker", None),
        (3, " 34", "M", "baker", None),
        (3, "1000", "M", "baker", None),
        (3, "٣", "M", "baker", None),
        (4, "20", "m", "baker", None),
        (4, "20", None, "baker", None),
        (6, "20", "F", "", None),
        (7, "20", "F", "café owner", None),
        (8, "20", "F", None, None),
        (None, None, None, None, None),
        (99, "999", "F", "baker", None),
    ]
)


def movie_line(movie_id: object, *genres: int, title: str = "Title") -> str:
    return "|".join(
        [str(movie_id), title, "", "", "", *map(str, make_genre_flags(*genres))]
    )


RATING_LINES = [
    "user\tmovie\trating",
    "",
    "1\t10\t5\t1700000000",
    "1\t10\t002",
    "1\t110\t1\tanything\tmore\r",
    "9\t500\t4\t",
    "9\t500\t4\t",
    "9\t4242\t4",
    "9\t1\t4\r",
    "9\t1\t4.5",
    "9\t\t4",
    "9\t1",
    "9\t1\t４",
    f"{HUGE_ID}\t2\t3",
    f"{HUGE_ID}9\t2\t3",
    "12\t3\t5000000000",
]
VIEWER_LINES = [
    "2|0|M|baker",
    "4|41|F|baker|1|extra",
    "4|42|X|baker|1",
    "6|21|F||1",
    "x|1|M|baker",
    "7|1|M",
    "7|1|M|baker\r",
    "7||M|baker",
    "",
    "50|007|M|café owner|",
]
MOVIE_LINES = [
    movie_line(1, 1),
    movie_line(2, 5),
    movie_line("002", 6, title='"Quoted'),
    movie_line(1750, 7),
    movie_line(0, 7),
    movie_line(3, 1, title="A|B"),
    movie_line(3, 1) + "\r",
    movie_line(3, 1)[:-1] + "2",
    movie_line("-3", 1),
    "",
]

DELIVERY_LINES = with_sequence_ids(
    [
        *[("ratings", "r.txt", line) for line in RATING_LINES],
        *[("viewers", "v.txt", line) for line in VIEWER_LINES],
        *[("movies", "m.txt", line) for line in MOVIE_LINES],
        *[
            ("occupations", "ab"[i % 2], line)
            for i, line in enumerate(["x", "x", "", "X", "x", "x ", "", "y"])
        ],
        ("Ratings", "other.txt", "1\t1\t1"),
    ],
    first=-(2**50),
    step=2**45 + 1,
)

MALFORMED_LIBSVM = [
    "",
    "   # comment",
    "\t",
    "1 2:1 1:1",
    "1 1:1 01:2",
    "1 0:1",
    "1 1:NaN",
    "1 1:1e999",
    "1e999 1:1",
    "1 1:1\n",
    "1 1:1\t2:1",
    "1 1:.5",
    "1 1:",
    "1:1",
]
TRAINING_LINES = [
    *[
        f"{(1, 2, 10)[i // 15]} 1:{i - 20.5} 2:{i % 3 * 2.5 - 2.5} 3:7 4:{i % 21} 5:{i % 20}"
        for i in range(45)
    ],
    "  -0   1:+1E0  3:7 7:0 ",
    "0 2:-0 3:7.0 4:1e-999",
]
TEST_LINES = [
    "1 1:-9 2:2.5 3:7",
    "10 1:20 2:1.25 3:7",
    "10 1:20 2:1.25 3:7",
    "3.5 6:1",
    "2",
    "2 3:7 7:0",
    "2 8:0",
]
REGRESSION_LINES = [
    *[f"{3 * i + i % 4} 1:{i} 2:5 3:{i % 4 * 1000}" for i in range(12)],
    "-1.5",
    "2 1:1 4:0",
]
DENSE_LINES = [
    *[f"({i // 10 * 2},[{i},0,{i % 2}])" for i in range(30)],
    "(2.0,(3,[0,2],[12,1]))",
    "(0,(3,[],[]))",
    "(0,[0,-0,0.0])",
    "(1,(0,[],[]))",
    f"(1,({HUGE_ID},[{HUGE_ID - 1}],[2]))",
    "(2.5,[1,2,3])",
    "(100,[1,2,3])",
    "(-1,[1,2,3])",
    "(1,[1])",
    "(1,[])",
    "(1,(3,[3],[1]))",
    "(1,(3,[1,0],[1,1]))",
    "(1,(3,[0,1],[1]))",
    "(1,(3,[],[1]))",
    "(1, [1,2,3])",
    "(1,[1e999,2,3])",
    " #(1,[1])",
]

EXAMPLE_LINES = with_sequence_ids(
    [
        *[
            ("class_train", "libsvm", line)
            for line in TRAINING_LINES + MALFORMED_LIBSVM
        ],
        *[("class_test", "libsvm", line) for line in TEST_LINES + MALFORMED_LIBSVM],
        *[("regress", "libsvm", line) for line in REGRESSION_LINES + MALFORMED_LIBSVM],
        *[("class_dense", "dense", line) for line in DENSE_LINES],
        ("class_train", "LIBSVM", "1 99:1"),
        ("", "libsvm", "1"),
        ("a/b=%c", "libsvm", "1 2:3"),
        ("007", "libsvm", "1 1:3"),
        ("all damaged", "libsvm", "x"),
        ("legacy", "csv", "1,2"),
    ]
)

POINT_TEXTS = [
    "0 0 0",
    "0 0 0",
    "1 0 0",
    "1.0000000001 0 0",
    "+2 -0 1e0",
    "9 9 9",
    "10 9 8",
    "1e6 0 0",
]
MALFORMED_POINTS = [
    "",
    "1 2",
    "1 2 3 4",
    "1  2 3",
    "1 2 3 ",
    "1,5 2 3",
    "NaN 1 2",
    "1e999 1 2",
    "1 2 3\n",
]
POINT_LINES = with_sequence_ids([(line,) for line in POINT_TEXTS + MALFORMED_POINTS])

EMBEDDINGS = with_sequence_ids(
    [
        *[([i % 4 * 10.0, i / 100], 0) for i in range(12)],
        *[([1.0, 2.0, 3.0], None)] * 12,
        (None, 1),
        ([], 1),
        ([1.0, None], 1),
        ([1.0, float("nan")], 1),
        ([float("-inf"), 1.0], 1),
    ]
)

LONG_PROFILE = ",".join(f"{feature}:{feature % 5}" for feature in range(6000, 0, -1))
MALFORMED_SPARSE = [
    "1:1,",
    ",",
    "1:1,01:2",
    "1:1 ",
    "1:1\n",
    "1:1e999",
    "1:NaN",
    "-1:1",
    "1",
    f"{HUGE_ID}9:1",
]

PROFILE_WRITES = with_sequence_ids(
    [
        ("user-1-profile", "1:5", timestamp_at(9)),
        ("user-1-profile", "2:4E0,1:+3.0,1700:30,10:0", timestamp_at(1)),
        *[
            ("user-1-profile", text, timestamp_at(10))
            for text in (None, *MALFORMED_SPARSE)
        ],
        ("USER-1-profile", "10:4,2:1.5", None),
        ("user-1-profile ", f"0:1,{HUGE_ID}:-0", None),
        ("user-77-profile", "1:1", None),
        ("user-77-profile", "", None),
        ("", LONG_PROFILE, None),
        ("\U0001f3ac", "2:5", None),
        ("￮", "2:5", None),
        (None, "1:1", None),
    ]
)
PROFILE_WRITES += PROFILE_WRITES[-3:]


def make_forest_row(
    model_id: str,
    movie_id: int | None,
    width: int,
    labels: list[float],
    levels: dict[int, list[float]],
) -> tuple:
    categories = [
        {"feature_index": index, "levels": values} for index, values in levels.items()
    ]
    return (model_id, "forest", movie_id, width, labels, categories, 0.0, [], [])


MODEL_CATALOG = [
    make_forest_row(
        "movie-10",
        10,
        1819,
        [4.0, 1.0, 5.0],
        {1: [0.0, -4.0, 4.0, 5.0], 0: [3.0, 0.0, 5.0], 7: [1.0]},
    ),
    make_forest_row("movie-3", 3, 1819, [0.0, 2.0], {}),
    make_forest_row("movie-500", 500, 1819, [5.0], {}),
    make_forest_row("a/b c", None, 7, [10.0, 1.0], {1: [0.0, -2.5, 2.5]}),
    make_forest_row("", None, 4, [1.0, 2.0], {}),
    ("line", "linear", None, 3, [], [], 2.5e-4, [2e23, 0.0, -1e7], []),
    ("wide line", "linear", None, 4, [], [], -1.0, [3.0, 0.001, 9.99e-4, 0.335], []),
    (
        "twins",
        "kmeans",
        None,
        3,
        [],
        [],
        0.0,
        [],
        [[x, 0.0, 0.0] for x in (2.0, 0.0, 0.0, -1e7)],
    ),
    ("single", "kmeans", None, 3, [], [], 0.0, [], [[5.0, 5.0, 5.0]]),
    ("flat", "kmeans", None, 2, [], [], 0.0, [], [[0.0, 0.0], [2.0, 0.0]]),
]


def make_leaf_row(
    model_id: str, tree_id: int, node_id: int, prediction: float, *stats: float
) -> tuple:
    return (model_id, tree_id, node_id, "leaf", -1, [], -1, -1, prediction, list(stats))


def split(
    model_id: str,
    tree_id: int,
    node_id: int,
    kind: str,
    feature_index: int,
    values: list,
    left_id: int,
    right_id: int,
) -> tuple:
    return (
        model_id,
        tree_id,
        node_id,
        kind,
        feature_index,
        values,
        left_id,
        right_id,
        0.0,
        [1.0] * (3 if model_id == "movie-10" else 2),
    )


DEEP_TREE_DEPTH = 130

TREE_NODES = [
    split("movie-10", 0, 0, "categoric", 1, [2.0, 0.0, 4.0, 0.5], 9, 1),
    make_leaf_row("movie-10", 0, 9, 2.0, 1.0, 1.0, 1.0),
    split("movie-10", 0, 1, "numeric", 1799, [1.0], 3, 2),
    make_leaf_row("movie-10", 0, 2, 1.0, 0.0, 3.0, 0.0),
    make_leaf_row("movie-10", 0, 3, 2.0, 0.1, 0.2, 0.7),
    split("movie-10", 1, 0, "categoric", 0, [1.0], 1, 2),
    make_leaf_row("movie-10", 1, 1, 1.0, 1.0, 2.0, 2.0),
    make_leaf_row("movie-10", 1, 2, 0.0, 1e7, 0.0, 2.5e-4),
    split("movie-3", 0, 0, "numeric", 2, [-0.5], 1, 2),
    make_leaf_row("movie-3", 0, 1, 1.0, 0.0, 1.0),
    make_leaf_row("movie-3", 0, 2, 1.0, 1.0, 1.0 + 1e-10),
    make_leaf_row("movie-500", 0, 0, 0.0, 8.0),
    *[
        split(
            "a/b c",
            0,
            node_id,
            "numeric",
            0,
            [node_id / 2 - 9],
            node_id + 1,
            node_id + 2,
        )
        for node_id in range(0, 2 * DEEP_TREE_DEPTH, 2)
    ],
    *[
        make_leaf_row("a/b c", 0, 2 * depth + 1, depth % 2, depth, 20.0)
        for depth in range(DEEP_TREE_DEPTH)
    ],
    make_leaf_row("a/b c", 0, 2 * DEEP_TREE_DEPTH, 0.0, 1.0, 0.0),
    split("a/b c", 1, 0, "categoric", 1, [2.0, 1.0], 2, 1),
    make_leaf_row("a/b c", 1, 1, 0.0, 3.0, 2.0),
    make_leaf_row("a/b c", 1, 2, 1.0, 2.0, 3.0),
    make_leaf_row("", 0, 0, 1.0, 1.0, 3.0),
    make_leaf_row("", 1, 0, 0.0, 3.0, 1.0),
]

_PAYLOADS = [
    "",
    "2:4,1:0",
    "2:-0",
    "2:5,1:3,1800:1",
    "2:4.5,8:1,0:7,1820:1,5:2e23",
    "1:500",
    f"{HUGE_ID}:1",
    LONG_PROFILE,
]
_REQUESTED_KEYS = ["user-1-profile", "user-77-profile", "user-2-profile", "", None]

SCORE_REQUESTS = with_sequence_ids(
    [
        *[
            (model_id, None, text, timestamp_at(i * 20))
            for model_id in ("movie-10", "a/b c", "")
            for i, text in enumerate(_PAYLOADS)
        ],
        *[
            ("movie-10", "user-1-profile", text, timestamp_at(200))
            for text in MALFORMED_SPARSE
        ],
        *[("movie-10", key, None, timestamp_at(200)) for key in _REQUESTED_KEYS],
        ("movie-10", None, "2:4", None),
        (
            "movie-10",
            None,
            "2:4",
            datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
        ),
        ("Movie-10", None, "2:4", timestamp_at(200)),
        (None, "user-1-profile", None, timestamp_at(200)),
        *[
            (model_id, "user-1-profile", text, timestamp_at(200))
            for model_id in ("line", "twins", "flat")
            for text in (
                "1,0,0",
                "0.9999999999,0,0",
                "1,0",
                "",
                None,
                "1,1e999,0",
                "1:1",
                "1, 0,0",
            )
        ],
    ],
    first=-50,
)
SCORE_REQUESTS += SCORE_REQUESTS[::4]

STUMP = ".,numeric,1,4.0,.l,leaf,0.0,stats,3.0:1.0,.r,leaf,2.0,stats,0:0:+2e0"
UNBALANCED_TREE = ".,categoric,1,4:-0,.l,numeric,0,0,.ll,leaf,1,stats,0:1,.lr,leaf,0,stats,5,.r,leaf,3,stats,-0:0:1:1"
MALFORMED_TREES = [
    None,
    "",
    "0",
    STUMP,
    f"0,{STUMP},",
    f"0,{STUMP}\n",
    f"0,{STUMP},.rr,leaf,0,stats,1",
    "0,.l,leaf,0,stats,1",
    "0,.r,leaf,0,stats,1",
    "0,.,numeric,1,4.0,.l,leaf,0,stats,1",
    "0,.,numeric,1,4.0,.r,leaf,0,stats,1,.l,leaf,0,stats,1",
    "0,.,numeric,1,4:5,.l,leaf,0,stats,1,.r,leaf,0,stats,1",
    "0,.,numeric,1,1e999,.l,leaf,0,stats,1,.r,leaf,0,stats,1",
    "0,.,numeric,-1,4,.l,leaf,0,stats,1,.r,leaf,0,stats,1",
    "0,.,leaf,0,stats,0:0.0:1e-999",
    "0,.,leaf,0,stats,2:-1",
    f"0,.,leaf,{'9' * 400},stats,1",
]
LINEAR_ARGS = ["1,2,3,4", "1", None, "1,x", "1,1e999"]
KMEANS_ARGS = [
    "1,1,5",
    "02,3,2,0,0,0,0,0",
    "0,3",
    "2,2,1",
    "1.5,2,1,1,1",
    f"{HUGE_ID},{HUGE_ID},1",
    "1",
]


def publish(
    txn_id: int,
    model_id: str,
    minutes: float,
    *trees: str | None,
    verbs: tuple = ("commit",),
) -> list[tuple]:
    commands = [
        *[("forest_add", tree) for tree in trees],
        *[(verb, None) for verb in verbs],
    ]
    return [
        (txn_id, model_id, verb, args, timestamp_at(minutes)) for verb, args in commands
    ]


MODEL_COMMANDS = with_sequence_ids(
    [
        *publish(
            1,
            "movie-10",
            100,
            f"0,{STUMP}",
            f"1,{UNBALANCED_TREE}",
            "2,.,leaf,0,stats,1:1",
        ),
        *publish(
            2,
            "movie-10",
            20,
            f"{HUGE_ID},{UNBALANCED_TREE}",
            verbs=("commit", "begin", "linear_set", "other"),
        ),
        *publish(3, "movie-10", 120, f"07,{STUMP}"),
        *publish(4, "movie-10", 0, f"0,{STUMP}", f"00,{STUMP}"),
        *publish(5, "movie-10", 0, f"0,{STUMP}", verbs=("begin",)),
        *publish(6, "movie-10", 0),
        *publish(
            1,
            "",
            -5000,
            f"0,.,numeric,{HUGE_ID - 1},0,.l,leaf,0,stats,1,.r,leaf,0,stats,0:1",
        ),
        *publish(7, "line", 0, f"0,{STUMP}"),
        *[
            row
            for i, tree in enumerate(MALFORMED_TREES)
            for row in publish(100 + i, "a/b c", 0, f"9,{STUMP}", tree)
        ],
        *[
            (200 + i, "line", "linear_set", args, timestamp_at(i))
            for i, args in enumerate(LINEAR_ARGS)
        ],
        *[
            (300 + i, "twins", "kmeans_set", args, timestamp_at(i))
            for i, args in enumerate(KMEANS_ARGS)
        ],
        *[(400, "flat", "kmeans_set", "1,1,5", timestamp_at(0))] * 2,
    ]
)
MODEL_COMMANDS += MODEL_COMMANDS[::3]

TABLES = {
    "ratings": RATINGS,
    "viewers": VIEWERS,
    "movies": MOVIES,
    "occupations": OCCUPATIONS,
    "delivery_lines": DELIVERY_LINES,
    "example_lines": EXAMPLE_LINES,
    "point_lines": POINT_LINES,
    "embeddings": EMBEDDINGS,
    "profile_writes": PROFILE_WRITES,
    "score_requests": SCORE_REQUESTS,
    "model_catalog": MODEL_CATALOG,
    "tree_nodes": TREE_NODES,
    "model_commands": MODEL_COMMANDS,
}
