"""Small tables of edge-case rows. All data, including the malformed lines, is synthetic test data."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from learntrail.sources.schemas import INTERACTIONS
from tests.support.tables import make_answer

HOT_USER_ID = 2**40 + 7
_START = datetime(2025, 1, 31, 20, tzinfo=timezone.utc)
_QUESTION_IDS = [question_id for question_id in range(45) if question_id % 9 != 4]
# Gaps in milliseconds at and near the boundaries of lag buckets, sessions and repeat intervals.
_GAPS = [
    0,
    0,
    0,
    1,
    59_999,
    60_000,
    360_000,
    660_000,
    1_800_000,
    1_800_001,
    3_600_000,
    86_400_000,
    2_592_000_000,
]
_ELAPSED = [None, 0.0, 999.9, 1000.0, 17_500.0, 298_999.0, 299_000.0, 300_000.0, 9e6]
_TAGS = [
    None,
    "",
    "  ",
    "3",
    "3 3 1",
    " 2\t5\n",
    "0 7 x9 1234567890 ٣",
    "007 8",
    "-1 4",
    "1 2 3 4 5 6 999999999",
]


def make_edge_case_tables(seed: int = 5) -> dict[str, list]:
    rng = random.Random(seed)
    interactions = _make_log(rng)
    lecture_types = ["intro", "Intro", "intro ", "étude", "\U0001f600", "Ａ"]
    cardinalities = {
        "category": 9,
        "response": 4,
        "lag": 150,
        "elapsed": 302,
        "distance": 32,
    }
    return {
        "interactions": interactions,
        "questions": [
            (q, q // 3 * 50 % 97, q % 4, q % 3 * 3 + 1, _TAGS[q % 10])
            for q in [*_QUESTION_IDS, 70, 2**33]
        ],
        "lectures": [(i * 2, i % 9, i % 7, lecture_types[i % 6]) for i in range(14)],
        "question_weights": [
            (
                q,
                rng.choice([-1.5, -0.25, 0.5, 0.5, 1.25, rng.gauss(0, 1)]),
                [rng.gauss(0, 0.8) for _ in range(32)],
            )
            for q in range(3, 75)
        ],
        "feature_weights": [
            (feature, code, round(rng.gauss(0, 0.3), 4))
            for feature, cardinality in cardinalities.items()
            for code in range(cardinality)
            if rng.random() < 0.85
        ],
        "interaction_feed": _make_feed(rng, interactions),
        "served_scores": _make_served_scores(rng, interactions),
        "logit_dumps": _make_logit_dumps(rng, interactions),
        "export_lines": _make_export_lines(),
        "catalog_lines": _make_catalog_lines(),
    }


def _make_row(
    rng: random.Random, user_id: int, timestamp: int, is_lecture: bool = False
) -> dict:
    content_id = rng.choice([7, rng.randrange(48), rng.randrange(48)])
    row = make_answer(
        0,
        user_id,
        timestamp,
        content_id,
        int(rng.random() < 0.25 + content_id % 5 / 10 + user_id % 3 / 8),
    )
    row["task_container_id"] = rng.randrange(3)
    row["user_answer"] = rng.randrange(4)
    row["prior_question_elapsed_time"] = rng.choice(_ELAPSED)
    row["prior_question_had_explanation"] = rng.choice([None, True, False])
    return row | (
        {"content_type_id": 1, "user_answer": -1, "answered_correctly": -1}
        if is_lecture
        else {}
    )


def _make_log(rng: random.Random) -> list[dict]:
    rows = []
    answer_counts = {
        HOT_USER_ID: 800,
        0: 1,
        1: 99,
        2: 100,
        3: 101,
        4: 200,
        5: 251,
    } | dict.fromkeys(range(10, 45), 35)
    for user_id, n_answers in answer_counts.items():
        timestamp = rng.choice([0, 0, 5000])
        for _ in range(n_answers):
            rows.append(_make_row(rng, user_id, timestamp))
            timestamp += rng.choice(_GAPS)
            if rng.random() < 0.08:
                rows.append(_make_row(rng, user_id, timestamp, is_lecture=True))
                timestamp += rng.choice(_GAPS)
    hot_timestamp = rows[400]["timestamp"]
    rows += [
        _make_row(rng, HOT_USER_ID, hot_timestamp, is_lecture=i % 50 == 0)
        for i in range(150)
    ]
    rows += [dict(rows[-1]) for _ in range(170)]
    rows += [_make_row(rng, 6, 0) for _ in range(7)]
    rows += [_make_row(rng, 7, timestamp, is_lecture=True) for timestamp in (0, 10)]
    # Most rows arrive in timestamp order; about 10% simulate late-arriving data.
    rows.sort(
        key=lambda row: row["timestamp"] + (rng.random() < 0.1) * rng.randrange(10**11)
    )
    return [row | {"row_id": 3 * i} for i, row in enumerate(rows)]


def _make_feed(rng: random.Random, interactions: list[dict]) -> list[dict]:
    def apply_random_update(row: dict) -> dict:
        updates = [
            {},
            {"timestamp": row["timestamp"] + 7},
            {"prior_question_elapsed_time": None},
            {"prior_question_had_explanation": True},
            {"user_id": 2},
            {"content_id": 99},
            {"content_type_id": 1, "answered_correctly": -1},
            {"content_type_id": 0, "answered_correctly": 0},
        ]
        return row | rng.choice(updates)

    new_rows = [
        _make_row(rng, rng.choice([HOT_USER_ID, 1, 8]), rng.randrange(10**9))
        | {"row_id": 3 * i + 1}
        for i in range(130)
    ]
    reassigned_rows = [
        row | {"user_id": 9} for row in interactions if row["user_id"] == 0
    ]
    upserts = [
        *new_rows,
        *map(
            apply_random_update,
            rng.choices(interactions, k=120) + rng.choices(new_rows, k=60),
        ),
        *reassigned_rows,
    ]
    delays = [
        timedelta(0),
        timedelta(hours=1),
        timedelta(hours=1, microseconds=1),
        timedelta(days=6),
    ]
    messages = []
    for delivery_id, row in enumerate(upserts):
        sent_at = _START + timedelta(minutes=rng.randrange(600))
        messages.append(
            row
            | {
                "delivery_id": delivery_id,
                "sent_at": sent_at,
                "received_at": sent_at + rng.choice(delays),
            }
        )
    messages += rng.choices(messages, k=40) + [messages[3]] * 60
    rng.shuffle(messages)
    return messages


def _make_served_scores(rng: random.Random, interactions: list[dict]) -> list[tuple]:
    models = {
        "coarse": lambda row: rng.choice([0.0, 0.3, 0.7, 0.7, 0.7, 1.0, None]),
        "Coarse": lambda row: min(
            max(rng.gauss(0.4 + 0.2 * row["answered_correctly"], 0.2), 0.0), 1.0
        ),
        "équilibre": lambda row: 0.5,
    }
    scores = [
        (
            row["row_id"] + (rng.random() < 0.05),
            name,
            model(row),
            _START + timedelta(hours=rng.randrange(900)),
        )
        for name, model in models.items()
        for row in rng.sample(interactions, 900)
    ]
    correct_answers = [row for row in interactions if row["answered_correctly"] == 1]
    scores += [
        (row["row_id"], "one-sided", 0.9, _START) for row in correct_answers[:12]
    ] + [(0, "silent", None, _START)]
    return scores + rng.choices(scores, k=100)


def _make_logit_dumps(rng: random.Random, interactions: list[dict]) -> list[tuple]:
    dumps = []
    for model, epoch in [("deep", 1), ("deep", 2), ("Deep", 1)]:
        for row in rng.sample(interactions, 25):
            unpadded_length = rng.choice([1, 2, 57, 100])
            logits = [
                rng.choice([800.0, -800.0, 0.0, -0.0, rng.gauss(0, 2), rng.gauss(0, 2)])
                for _ in range(100)
            ]
            mask = [int(position < unpadded_length) for position in range(100)]
            targets = [rng.randrange(2) * flag for flag in mask]
            dumps.append(
                (
                    row["row_id"] + (rng.random() < 0.1),
                    model,
                    epoch,
                    logits,
                    mask,
                    targets,
                )
            )
    return dumps + rng.choices(dumps, k=10)


def _make_export_lines() -> list[tuple]:
    header = ",".join(INTERACTIONS)
    files = {
        1: [
            header,
            "1,0,5,3,0,0,2,1,,",
            " 2 , 10,5,3,1,0,-1,-1, 1500.25 ,tRuE\r",
            "1,0,5,3,0,0,2,1,,",
            "0000000000000000000000007,0,-9223372036854775808,3,0,0,2,1,0,FALSE",
            header,
            "",
            "3,0,5,3,0,0,2,1,",
            "3,0,5,3,0,0,2,1,,,",
            "+3,0,5,3,0,0,2,1,,",
            "3.0,0,5,3,0,0,2,1,,",
            "\t3,0,5,3,0,0,2,1,,",
            "٣,0,5,3,0,0,2,1,,",
            "3,0,9223372036854775808,3,0,0,2,1,,",
            "3,0,5,3,2147483648,0,2,1,,",
            "3,,5,3,0,0,2,1,,",
            "3,0,5,3,0,0,2,1,1e3,",
            "3,0,5,3,0,0,2,1,5.,",
            "3,0,5,3,0,0,2,1,-5,",
            "3,0,5,3,0,0,2,1,,yes",
            "3,0,5,3,0,0,2,1,,falſe",
            "3,0,5,3,0,0,2,1,,true\N{LINE SEPARATOR}",
        ],
        2: [
            " note ," + ",".join(reversed(INTERACTIONS)) + ",row_id\r",
            "x,false,12,0,3,4,0,9,8,77,6,ignored",
        ],
        3: [header.replace("user_id", "User_id"), "1,0,5,3,0,0,2,1,,"],
        5: [header],
    }
    rows = [
        (file_id, line_number, line)
        for file_id, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
    return [*rows, (4, 2, "1,0,5,3,0,0,2,1,,")]


def _make_catalog_lines() -> list[tuple]:
    files = {
        "questions.csv": [
            "tags,question_id,editor,part,bundle_id,correct_answer\r",
            "1 2,0,a,2,5,1",
            " ,0,b,3,5,1",
            "9,0,c,-3,5,1",
            " 4\t5 ,500,d,7,8,0\r",
            "1,501,e,2147483648,8,0",
            "1,502",
        ],
        "lectures.csv": [
            "lecture_id,tag,part,type_of",
            "0,0,0,intro",
            "2,4,1, ",
            "77,4,1, two words ",
        ],
        "Lectures.csv": ["lecture_id,tag,part,type_of", "78,4,1,ignored"],
    }
    return [
        (file_name, line_number, line)
        for file_name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
