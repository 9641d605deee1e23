"""Small test tables covering edge cases that the schemas allow but real data rarely contains.

All data is synthetic, including the malformed lines. One user and one business each account for a
third of the rows, IDs are irregular, line numbers exceed 32 bits, and any other value may be null.
"""

import json
import math
import random
from datetime import datetime, timedelta

EDGE_CASE_IDS = [
    "",
    " u1",
    "U1",
    "u1 ",
    "é",
    "é",
    "😀",
    "￮",
    "a,b",
    'q"',
    "#x",
    "l\nm",
    "same",
]
USERS = [f"u{n}" for n in range(60)] + EDGE_CASE_IDS + ["None", "user_id9"]
BUSINESSES = [f"b{n}" for n in range(30)] + EDGE_CASE_IDS
CATEGORIES = [f"Kind {n}" for n in range(12)] + [
    "",
    "A,B",
    " Tea",
    "Tea",
    "tea",
    "茶",
    "😀",
    "￮",
]
COUNTER_COLUMNS = ["useful", "funny", "cool", "fans"] + [
    f"compliment_{kind}"
    for kind in "hot more profile cute list note plain cool funny writer photos".split()
]
DATES = [
    "2020-02-29",
    "2020-2-9",
    "2022-04-02",
    "2021-02-30",
    "2019",
    "2019/03/01",
    "",
    "0000-1-1",
]
DATES += [
    "2019-03-01 08:15:00",
    " 2019-03-01",
    "2019-03-01\n",
    "0001-1-1",
    "2010-10-10",
    None,
]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]


def generate_edge_case_tables(seed=7):
    """Generate the rows of every stored table, keyed by table name."""
    rng = random.Random(seed)

    def maybe_replace(value, alternatives, keep_probability=0.85):
        return value if rng.random() < keep_probability else rng.choice(alternatives)

    def random_list(values, max_size):
        return rng.choices(values, k=rng.randint(0, max_size))

    def make_pair():
        return {
            "user_id": maybe_replace("u0", USERS, 0.33),
            "business_id": maybe_replace("b0", BUSINESSES, 0.33),
        }

    def random_stars():
        return maybe_replace(
            float(rng.randint(1, 5)), [*NON_FINITE_VALUES, 3.3, 0.0, -2.0, 9.5]
        )

    def random_count():
        return maybe_replace(rng.randint(0, 9), [None, -1, 2**40])

    def with_line_numbers(records):
        line_numbers = rng.sample(range(-(2**20), 2**45), len(records))
        return [
            {"line_no": line_no, **record}
            for line_no, record in zip(line_numbers, records)
        ]

    def with_duplicates(records):
        return records + rng.choices(records, k=len(records) // 5)

    def make_business():
        hours = {
            day: maybe_replace("9:0-17:0", [None])
            for day in random_list(["Mon", "Tue", "Wed"], 4)
        }
        return {
            "business_id": maybe_replace("b0", BUSINESSES[:-8], 0.1),
            "business_name": maybe_replace("Shop", [None]),
            "stars": random_stars(),
            "review_count": random_count(),
            "categories": maybe_replace(
                ", ".join(random_list(CATEGORIES, 6)), [None, "Tea,", "Tea, "]
            ),
            "open_hours": maybe_replace(hours, [None]),
        }

    def make_user():
        friends = rng.choice([", ", ",", " ,  "]).join(
            random_list(USERS, rng.choice([3, 70]))
        )
        return {
            "user_id": maybe_replace("u0", USERS[5:], 0.1),
            "average_stars": random_stars(),
            "review_count": random_count(),
            "member_since": rng.choice(DATES),
            "friends": maybe_replace(friends, [None, "None", "u1,"]),
            "elite": rng.choice([None, "", "None", "2016, 2017"]),
        } | {name: random_count() for name in COUNTER_COLUMNS}

    def make_checkin():
        slots = {
            slot: random_count()
            for slot in random_list(["Fri-9", "Fri-19", "", "😀", "￮"], 5)
        }
        return {
            "business_id": rng.choice(BUSINESSES),
            "time_slots": maybe_replace(slots, [None]),
        }

    def random_timestamp():
        timestamp = datetime(2021, 1, 31, 23, 59, 59) + timedelta(
            days=rng.randint(0, 70)
        )
        edge_cases = [None, datetime(1960, 5, 1), timestamp + timedelta(microseconds=1)]
        return maybe_replace(
            maybe_replace(timestamp, [datetime(2021, 3, 1)], 0.6), edge_cases
        )

    def make_review(index):
        votes = {vote: random_count() for vote in ("useful", "funny", "cool")}
        return {
            "review_id": f"r{index}",
            **make_pair(),
            "stars": random_stars(),
            **votes,
        }

    def make_json_line(record):
        invalid_values = [None, "7", 7, 1.5, ["x"], {"k": 1}, {"k": "1"}, True, 2**63]
        corrupted_record = {
            maybe_replace(key, [key.title()], 0.97): maybe_replace(
                value, invalid_values, 0.95
            )
            for key, value in record.items()
            if not isinstance(value, float) or math.isfinite(value)
        }
        line = json.dumps(corrupted_record, ensure_ascii=rng.random() < 0.5)
        duplicate_key_line = '{"business_id": 1, "user_id": "first", ' + line[1:]
        edge_case_lines = [
            line[:-3],
            "",
            "[]",
            "null",
            f" {line}\t",
            line + "x",
            line * 2,
            duplicate_key_line,
        ]
        return maybe_replace(line, edge_case_lines)

    def make_csv_line():
        edge_case_stars = [
            "5",
            " 2e0 ",
            "+.5",
            "4f",
            "NaN",
            '"3"',
            "",
            "1e999",
            "3,web",
            "٣",
        ]
        stars_field = maybe_replace("4.0", edge_case_stars, 0.6)
        line = ",".join([*make_pair().values(), stars_field]).replace("\n", "")
        edge_case_lines = [
            "user_id,business_id,stars",
            "",
            "  ",
            "cut",
            "new,pair",
            ",",
            "n,b0,1",
        ]
        return maybe_replace(line, edge_case_lines)

    ratings = [{**make_pair(), "stars": random_stars()} for _ in range(1200)]
    ratings += [
        {"user_id": f"twin{n}", "business_id": f"b{b}", "stars": 3.3}
        for n in range(5)
        for b in range(5 + n)
    ]
    ratings += [{"user_id": "islander", "business_id": "island", "stars": 2.0}]
    holdout = [{**make_pair(), "stars": random_stars()} for _ in range(400)]
    holdout += [{"user_id": "stranger", "business_id": "nowhere", "stars": 4.0}]
    scores = [
        {
            **maybe_replace(row, [make_pair()]),
            "score": maybe_replace(rng.uniform(0, 6), [*NON_FINITE_VALUES, 3.0]),
        }
        for row in holdout[5:]
    ]
    businesses = with_duplicates([make_business() for _ in range(70)])
    users = with_duplicates([make_user() for _ in range(110)])
    records_by_file = {
        "business.json": businesses[:60]
        + [make_business() | {"business_id": b} for b in EDGE_CASE_IDS],
        "user.json": users[:80] + [make_user() | {"user_id": u} for u in USERS[:10]],
        "checkin.json": [make_checkin() for _ in range(40)],
        "tip.json": [make_pair() for _ in range(60)],
        "photo.json": [make_pair() for _ in range(60)],
        "review.json": [make_review(index) for index in range(90)],
        "train.csv": [make_pair()],
        "other.json": [make_pair()],
    }
    reviews = [
        make_review(index) | {"posted_at": random_timestamp()} for index in range(500)
    ]
    return {
        "train_ratings": with_line_numbers(ratings),
        "holdout_pairs": with_line_numbers(holdout),
        "outside_scores": with_line_numbers(scores),
        "businesses": with_line_numbers(businesses),
        "user_profiles": with_line_numbers(users),
        "checkins": with_line_numbers(
            with_duplicates([make_checkin() for _ in range(50)])
        ),
        "reviews": with_duplicates(reviews) + reviews[:1] * 250,
        "tips": with_duplicates(
            [make_pair() | {"posted_at": random_timestamp()} for _ in range(200)]
        ),
        "photos": with_duplicates(
            [make_pair() | {"photo_id": f"p{index}"} for index in range(90)]
        ),
        "csv_lines": with_line_numbers(
            [
                {"file_name": name, "raw_line": make_csv_line()}
                for name in ["train.csv"] * 300
                + ["pairs.csv"] * 120
                + ["tip.json", "Train.csv"]
            ]
        ),
        "json_lines": with_line_numbers(
            [
                {"file_name": name, "raw_line": make_json_line(record)}
                for name, records in records_by_file.items()
                for record in records
            ]
        ),
    }
