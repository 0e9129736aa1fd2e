"""A small synthetic fleet dataset covering the edge cases that the schemas allow."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

from fleetlife.schema import READINGS
from tests.support import read_rows, write_tables

MAX_UNIT_ID = 2**63 - 1
MISSING_VALUES = (None, math.nan, math.inf, -math.inf)

_CYCLES = {
    1: range(1, 151),
    2: range(1, 30),
    3: range(1, 31),
    4: [1],
    5: [1, 2, 10],
    7: [
        *range(5, 200),
        230,
        300,
        301,
        420,
        *range(1000, 3000, 50),
        *range(10**10, 10**10 + 70),
    ],
    -8: range(-3, 100),
    MAX_UNIT_ID: range(1, 71),
    MAX_UNIT_ID - 1: range(20, 71),
}
_TRUTH = {
    1: 20,
    2: 300,
    3: None,
    5: 0,
    7: 126,
    -8: -30,
    MAX_UNIT_ID: 125,
    MAX_UNIT_ID - 1: 125,
    99: 7,
}
_RUNS = [
    (1, "a", None, None),
    (2, "b", 125, 1),
    (3, None, 100, 3),
    (4, "d", 125, 77),
    (5, "idle", None, 1),
]

# Synthetic, deliberately corrupted input lines.
_EDGE_CASE_LINES = [
    "",
    " \t\r",
    "unit cycle os1",
    "3",
    "3 1",
    "003 01 5. .5 +1e2 -1E-2 NaN 1e999 1e-999 -0",
    "\t3  2\r7 \r",
    "3 3 nan",
    "3 3 -NaN",
    "3 3 Infinity",
    "3 3 1,5",
    "3 3 41.8f",
    "3 3 1d",
    "3 3 0x10",
    "3 3 .",
    "3 3 1e",
    "3 3 １",
    "3 3 1",
    "3 3 1 ",
    "3 3 1\x0b2",
    "+3 3 1",
    "3 3.0 1",
    f"{'9' * 18} 1 1",
    f"{'9' * 19} 1 1",
    "3 4" + " 1" * 24,
    "3 5" + " 1" * 25,
    "3 6" + f" {'1' * 2000}" * 23 + " x",
]
_TRUTH_LINES = {
    1: ["112 ", "", "\t98\r", "007", "5"],
    2: ["12 40", "n/a", " ", "-1", "69"],
    3: ["1", "2"],
    5: ["9" * 19, "4 "],
    6: [" "],
}


def write_edge_case_fleet(output_dir: Path, sample_dir: Path, seed: int = 7) -> str:
    """Write all fleet tables. Readings are sampled from `sample_dir` so that its stored models still apply."""
    rng = Random(seed)
    sample_rows = read_rows(sample_dir, "train_cycles")

    def sample_readings() -> dict:
        row = rng.choice(sample_rows)
        return {
            name: rng.choice(MISSING_VALUES) if rng.random() < 0.001 else row[name]
            for name in READINGS
        }

    def add_duplicates(rows: list) -> list:
        with_duplicates = (
            rows + rng.choices(rows, k=len(rows) // 10) + rows[-1:] * (len(rows) // 2)
        )
        return rng.sample(with_duplicates, len(with_duplicates))

    def generate_histories() -> list[dict]:
        rows = [
            {"unit": u, "cycle_no": c, **sample_readings()}
            for u, cycles in _CYCLES.items()
            for c in cycles
        ]
        for row in rows:
            row.update(s1=rng.choice(MISSING_VALUES), s5=rng.choice([0.0, -0.0]))
            row.update(
                s10=1.0 if row["unit"] == 4 else None,
                s16=0.1 if row["unit"] == 1 else rng.random(),
            )
            row.update(s18=rng.random() if row["unit"] == 1 else None)
            if row["unit"] == MAX_UNIT_ID:
                row["s8"] = 2714.11
            if row["unit"] == MAX_UNIT_ID - 1:
                row["s3"] = rng.choice(MISSING_VALUES)
            if (row["unit"], row["cycle_no"]) == (1, 150):
                row.update(dict.fromkeys(READINGS, math.nan))
        return add_duplicates(rows)

    def generate_timestamp() -> datetime:
        return datetime(1969, 12, 29, tzinfo=UTC) + timedelta(
            microseconds=rng.randrange(6 * 86_400 * 10**6)
        )

    message_keys = [
        (7, c) for c in (1, 100, 100, 229, 1025, *range(10**10 + 60, 10**10 + 160))
    ]
    message_keys += [(11, c) for c in (*range(1, 46), 45, 44, 20, 3)]
    message_keys += [
        (2, 30),
        (1, 60),
        (MAX_UNIT_ID, 70),
        (12, 1),
        (None, 4),
        (3, None),
        (3, 0),
        (13, -1),
        (None, None),
    ]
    feed = [
        {
            "msg_id": msg_id,
            "unit": unit,
            "cycle_no": cycle,
            "sent_at": None if msg_id % 11 == 0 else generate_timestamp(),
            "received_at": generate_timestamp(),
            **sample_readings(),
            **(
                {"s2": math.nan} if (unit, cycle) == (11, 3) or msg_id % 97 == 0 else {}
            ),
        }
        for msg_id, (unit, cycle) in enumerate(
            rng.sample(message_keys, len(message_keys)), start=-20
        )
    ]
    notices = [
        (notice_id, unit, generate_timestamp())
        for notice_id, unit in enumerate([7, 7, None, 5, 11, 13, 404, 3])
    ]

    unit_cycles = [
        (u, c)
        for u, cycles in _CYCLES.items()
        for c in (*cycles[::20], cycles[-1], cycles[-1], 999)
    ]
    forecast_keys = [(run, u, c) for run in (1, 2, 3, 9) for u, c in unit_cycles] + [
        (4, MAX_UNIT_ID, 70)
    ] * 2
    forecasts = [
        (
            forecast_id,
            *key,
            rng.choice(
                [*MISSING_VALUES, -5.0, 20.0, *(rng.uniform(0, 250) for _ in range(20))]
            ),
        )
        for forecast_id, key in enumerate(rng.sample(forecast_keys, len(forecast_keys)))
    ]
    forecasts += [
        (10_000, 4, MAX_UNIT_ID, 70, 140.0),
        (10_001, 4, MAX_UNIT_ID - 1, 70, 125.0),
    ]

    lines = [
        *_EDGE_CASE_LINES,
        *(f"{unit} {cycle} 0.5 {cycle}" for unit in (10, 2) for cycle in (1, 2, 2, 9)),
    ]
    files = [(1, "train"), (1, "test"), (2, "test"), (3, "test"), (4, "test")]
    return write_tables(
        output_dir,
        train_cycles=generate_histories(),
        test_cycles=generate_histories(),
        test_truth=list(_TRUTH.items()),
        telemetry_lines=[
            (*file, line_no, line)
            for file in files
            for line_no, line in enumerate(lines, 1)
        ],
        rul_lines=[
            (s, line_no, line)
            for s, lines in _TRUTH_LINES.items()
            for line_no, line in enumerate(lines, 1)
        ][::-1],
        cycle_feed=add_duplicates(feed),
        failure_notices=add_duplicates(notices),
        forecast_log=add_duplicates(forecasts),
        forecast_runs=_RUNS,
        model_nodes=read_rows(sample_dir, "model_nodes"),
    )
