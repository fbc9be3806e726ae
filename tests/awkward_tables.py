"""Small test tables of edge-case values. All data is synthetic."""

import json
import random
from datetime import datetime, timedelta

from tests.helpers import INF, NAN, write_parquet

USERS = [f"u{n}" for n in range(24)] + [
    "",
    "u1 ",
    " u1",
    "U1",
    'a,"b"',
    "\\N",
    "#7",
    "ü山",
    "😀",
]
BUSINESSES = [f"b{n}" for n in range(10)] + [
    "",
    "b1 ",
    "B1",
    "x,y",
    "back\\",
    "～",
    "😀",
]
STARS = [1.0, 2.0, 3.0, 4.0, 5.0] * 6 + [0.0, 10.0, 3.5, None, NAN, INF, -INF]
ATTRIBUTE_NAMES = ["Cards", "Kids", "kids", "Café", "a.b `c`", ""]
ATTRIBUTE_VALUES = ["True", "False"] * 5 + [
    None,
    "",
    "true",
    "False ",
    "{}",
    "{'kerb': False}",
    '{"patio":"False"',
    '{"junk":"False"} trailing',
    ' {"patio":"False","floors":2,"gone":null} ',
    '{"annex":{"heated":"False"},"Cards":"True","list":["False"]}',
]
SLOTS = [
    "Sun-9",
    "Mon-8",
    "Mon-9",
    "Fri-18",
    "Sat",
    "Tue-",
    "Wed-1-30",
    "fri-18",
    "-3",
    "",
]


def _tables(rng):
    def sample_up_to(values, max_size):
        return rng.sample(values, rng.randint(0, max_size))

    def make_pair():
        use_hot_key = rng.random() < 0.2
        return rng.choice([*USERS, None]), (
            "b0" if use_hot_key else rng.choice([*BUSINESSES, None])
        )

    def make_rating():
        return (*make_pair(), rng.choice(STARS))

    def make_attributes():
        return {
            name: rng.choice(ATTRIBUTE_VALUES)
            for name in sample_up_to(ATTRIBUTE_NAMES, 6)
        }

    def make_slots():
        return {
            slot: rng.choice([1, 1, 2, 3, 0, -1, None])
            for slot in sample_up_to(SLOTS, 6)
        }

    def make_business(business_id):
        stars = rng.choice([2.0, 3.0, 3.5, 4.5] * 4 + [None, NAN])
        int_fields = rng.choice([2, 3, 40, 700] * 4 + [None]), rng.choice(
            [0, 1] * 8 + [None]
        )
        return business_id, stars, *int_fields, make_attributes() or None

    def make_user(user_id):
        average_stars = rng.choice([1.25, 2.5, 3.71, 4.0, 4.99] * 3 + [None, NAN, INF])
        friends = rng.choices([*USERS, None], k=rng.randint(0, 20))
        return user_id, average_stars, friends or None, make_slots() or None

    def make_event(event_id):
        rated_at = datetime(2024, 1, 1) + timedelta(hours=12 * rng.randint(0, 9))
        arrived_at = rated_at + timedelta(days=rng.choice([0, 0, 400]))
        return event_id, *make_rating(), rng.choice([rated_at] * 9 + [None]), arrived_at

    def to_line_rows(lines):
        file_names = ["001", "a b+c%20é.txt", "z=1.txt"]
        return [
            (rng.choice(file_names), 3 * n + 2, line) for n, line in enumerate(lines)
        ]

    def to_json_lines(records):
        return to_line_rows(
            [*map(json.dumps, records), "", "null", "[]", '{"business_id":"b1"']
        )

    targets = [make_rating() for _ in range(250)] + [
        ("new", "b1", 4.0),
        ("u1", "new", 4.0),
    ]
    scores = [
        (
            *rng.choice(targets)[:2],
            rng.choice(["item", "model"] * 4 + ["Item", "", "01", "a/b"]),
        )
        + (rng.choice([rng.uniform(-1, 7)] * 8 + STARS[-8:]),)
        for _ in range(900)
    ]
    events = [make_event(7 * n) for n in range(150)]
    raw_stars = ["4", " 2.5 ", "4e0", "-.5", "5.", "1e999", "NaN", "4d", "", "3,extra"]
    rating_lines = [
        f"{rng.choice(USERS[20:])},b1,{rng.choice(raw_stars)}" for _ in range(200)
    ]
    fields = ["business_id", "stars", "review_count", "is_open", "attributes"]
    raw_businesses = [
        make_business(key) for key in rng.choices([*BUSINESSES, None, 7], k=30)
    ]
    return {
        "train_ratings": [make_rating() for _ in range(330)],
        "target_pairs": targets,
        "stored_scores": [*scores, (None, None, "idle", None)],
        "user_profiles": [make_user(key) for key in USERS[2:]],
        "businesses": [make_business(key) for key in BUSINESSES if key != "b2"],
        "checkins": [(make_pair()[1], make_slots() or None) for _ in range(50)],
        "rating_feed": events + events[::5],
        "rating_lines": to_line_rows([*rating_lines, "", "u1,b1"]),
        "business_lines": to_json_lines(
            dict(zip(fields, row)) for row in raw_businesses
        ),
        "user_lines": to_json_lines(
            {
                "user_id": key,
                "average_stars": rng.choice([4, 3.5, "2.25", "n/a", None, True]),
            }
            for key in [*USERS, None, 7]
        ),
        "checkin_lines": to_json_lines(
            {"business_id": make_pair()[1], "time": make_slots()} for _ in range(30)
        ),
    }


def write_edge_case_tables(folder, seed=1):
    """Write one Parquet file per table."""
    for table_name, rows in _tables(random.Random(seed)).items():
        write_parquet(f"{folder}/{table_name}.parquet", table_name, rows)
