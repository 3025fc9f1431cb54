"""Small synthetic input tables covering edge cases."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
TIME = pa.timestamp("us")
MONEY = pa.decimal128(18, 6)
MEASUREMENT_TYPES = dict.fromkeys(["x", "y", "mass", "tilt"], pa.float64()) | {
    "pores": pa.int32()
}
MEASUREMENT_TYPES |= dict.fromkeys(["color", "shape", "maker"], pa.string())
ENTRIES_TYPE = pa.list_(pa.struct({"feature": pa.string(), "reading": pa.float64()}))

START_TIME = datetime(2025, 3, 8, 22)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        " red",
        "Red",
        "NULL",
        "NaN",
        "0042",
        "é",
        "e\u0301",
        "ｏ",
        "🔷",
        "#1",
        "it's",
    ),
    *(
        'say "hi"',
        '"',
        '""',
        "a,b",
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "cr\r",
        "x" * 4000,
    ),
]
# Deliberately malformed lines, plus valid lines that only look malformed.
EDGE_CASE_CSV_LINES = [
    *("", " ", ",,,,", "1,2,red,circle", "1,2,red,circle,1,", "x,y,color,shape,label"),
    *(
        '1,2,re"d,circle,1',
        '1,2,"red,circle,1',
        '1,2,"red"x,circle,1',
        '1,2, "red",circle,1',
    ),
    *(
        '"0,5",2,red,circle,1',
        "1e999,2,red,circle,1",
        " 1,2,red,circle,1",
        "1d,2,red,circle,1",
    ),
    *(
        "Infinity,2,red,circle,1",
        "nan,2,red,circle,1",
        "٣,2,red,circle,1",
        "1\n,2,red,circle,1",
    ),
    *(
        "1,2,red,circle,",
        '1,2,red,circle,""',
        '"3.","-.5","a,""b""","",NaN',
        "NaN,,NaN,,0",
    ),
    *("+1.2E-3,3,é,🔷,1", '1,2,"""",circle,0', '1,2,"' + '""a' * 3000 + '",circle,0,0'),
]


def _to_extreme_value(value):
    if (
        not isinstance(value, datetime)
        or START_TIME + 36 * HOUR <= value < START_TIME + 192 * HOUR
    ):
        return value
    if value < START_TIME + 36 * HOUR:
        return datetime(1969, 12, 31) + (value - START_TIME)
    return datetime(9999, 12, 31) + min(value - START_TIME - 240 * HOUR, timedelta())


def _random_timestamp(rng, days=3):
    """Sample a timestamp at 20-minute granularity to cause ties, occasionally in a later week."""
    offset = timedelta(days=8) if rng.random() < 0.1 else timedelta()
    return START_TIME + offset + rng.randrange(days * 72) * timedelta(minutes=20)


def _random_delay(rng):
    edge_cases = [HOUR, HOUR + TICK, -3 * HOUR, 30 * HOUR, 200 * HOUR]
    return (
        rng.choice(edge_cases) if rng.random() < 0.15 else rng.randrange(6) * HOUR / 6
    )


def _inject_missing_values(rng, values, missing_rate):
    missing_markers = [
        [None, nan, inf, -inf] if isinstance(value, float) else [None]
        for value in values
    ]
    return [
        rng.choice(markers) if rng.random() < missing_rate else v
        for v, markers in zip(values, missing_markers)
    ]


def _generate_records(rng, ids):
    observed = []
    provider = [(next(ids), START_TIME, *[None] * 8)]
    sizes = {
        1: 430,
        2: 130,
        3: 60,
        4: 45,
        5: 30,
        6: 25,
        7: 14,
        8: 12,
        9: 3,
        -(2**62): 1,
        11: 40,
    }
    for stream_id, size in sizes.items():
        for _ in range(size):
            event_ts, x = _random_timestamp(rng), rng.random()
            color = rng.choice(
                ["red", "red", "blue", "green", rng.choice(EDGE_CASE_TEXTS[:11])]
            )
            shape = rng.choice(["circle", "square", "ring, 1.5"])
            maker = rng.choice(
                [rng.choice(EDGE_CASE_TEXTS), f"maker {rng.randrange(150)}"]
            )
            tilt = 2.5 if stream_id == 3 else rng.gauss(0, 4)
            values = [
                x,
                round(rng.random(), 1),
                rng.paretovariate(1.1),
                tilt,
                rng.randrange(4),
            ]
            values += [color, shape, maker]
            is_scrap = x > 0.5 if event_ts < START_TIME + 36 * HOUR else color == "red"
            label = "scrap" if is_scrap else "pass"
            if rng.random() < 0.12:
                label = rng.choice([None, "rework", "rework", "Pass", "", "🔷", "ｏ"])
            label = {6: "pass", 9: None}.get(stream_id, label)
            observed_values = _inject_missing_values(
                rng, values, {7: 0, 8: 1}.get(stream_id, 0.3)
            )
            if stream_id == 4 or (stream_id == 2 and event_ts > START_TIME + 8 * HOUR):
                observed_values[1] = None
            record_id = next(ids)
            arrival_ts = event_ts + _random_delay(rng)
            observed.append(
                (record_id, stream_id, event_ts, arrival_ts, label, *observed_values)
            )
            if rng.random() < 0.9:
                values[0] += rng.random() < 0.05
                available_ts = arrival_ts + rng.choice(
                    [-HOUR, -HOUR - TICK, _random_delay(rng), _random_delay(rng)]
                )
                provider.append(
                    (
                        record_id,
                        available_ts,
                        *_inject_missing_values(rng, values, 0.05),
                    )
                )
    return observed, provider


def _make_prices():
    costs = {
        "x": "1.5",
        "X": "9",
        "mass": "0.1",
        "pores": "3",
        "shape": "0",
        "maker": "-0.25",
    }
    costs |= {"color": "1.25", "a.b": "4", "label": "0.5", "unused": "2"}
    return [(name, Decimal(cost)) for name, cost in costs.items()] + [("y", None)]


def _settings():
    return [
        (1, "k-max-mean", 3, 20, "increasing", "ipf", Decimal("0.5")),
        (2, "k-global-best", 10, None, "decreasing", "simple", Decimal("2.5")),
        (3, None, None, 1, None, None, Decimal("0.1")),
        (4, "k-best", 2, 500, "equal", "ipf", Decimal("0")),
        (5, "K-Best", 0, 100, "equal", "ipf", None),
        (6, "k-best", 1, 100, "equal ", "simple", Decimal("-1")),
        (7, "k-best", 1, 0, "equal", "manual", Decimal("1")),
        (99, "", 1, 100, "equal", "ipf", Decimal("1")),
    ]


def _generate_csv_lines(rng):
    def generate_rows(size):
        for _ in range(size):
            x = rng.random()
            color = rng.choice(["red", "blue", "green"])
            yield f"{x:.4f},{rng.random():.4f},{color},{rng.choice('ab')},{int(x > 0.5)}"

    header = "x,y,color,shape,label"
    files = {
        1: [header, *generate_rows(130), *EDGE_CASE_CSV_LINES, *generate_rows(130)],
        2: [header, *generate_rows(40)],
        3: [header, *generate_rows(3)],
        4: [header],
        5: ['depth,"bay, north",,depth,target', "1,P,,2,0", "2.5,7,NaN,x,1", "1,P"],
        6: ['"x",y,color,shape,label', *generate_rows(2)],
        7: ['x,"y', "1,2"],
        8: ["", "1"],
        9: [header, *["1,2,,,0", "3,,,,1"] * 4],
        10: ["only", "1", '""', ""],
    }
    lines = [
        (file_id, *line)
        for file_id, texts in files.items()
        for line in enumerate(texts)
    ]
    return [*lines, (11, 5, "1,2,red,a,1")]


def _generate_samples(rng, ids):
    feature_names = ["y", "label", "a.b", "A.B", "with space", "", "`"]
    samples = []
    for dataset_id, size in {1: 230, 2: 3, 3: 2, 4: 1, 5: 40}.items():
        for _ in range(size):
            label = rng.choice(["a", "b", "a", "b", "c", None])
            selected = rng.sample(feature_names, rng.randrange(8))
            entries = [(name, rng.gauss(3 * (label == "a"), 1)) for name in selected]
            edge_cases = [
                None,
                (None, 1.0),
                ("never", None),
                ("flat", 2.0),
                ("y", 7.0),
                ("y", nan),
            ]
            entries += rng.sample(edge_cases, rng.randrange(3))
            entries = None if dataset_id == 3 or rng.random() < 0.03 else entries
            samples.append(
                (next(ids), dataset_id, _random_timestamp(rng), label, entries)
            )
    return samples


def _generate_requests(rng, ids):
    requests = []
    costs = ["1", "1", "1", "2", "0.3", "0", "-2", "7.123456"]
    for stream_id, size in {
        1: 450,
        2: 60,
        3: 65,
        4: 30,
        5: 20,
        6: 30,
        50: 1,
        51: 25,
    }.items():
        for _ in range(size):
            event_ts = _random_timestamp(rng)
            gain = rng.choice(
                [rng.gauss(0, 1)] * 8 + [0.25, 0.25, 0.0, -0.0, None, nan, inf]
            )
            cost = Decimal(
                rng.choice({5: ["0"], 6: ["1", "999999999999"]}.get(stream_id, costs))
            )
            cost = None if stream_id == 50 or rng.random() < 0.05 else cost
            requests.append(
                (
                    next(ids),
                    stream_id,
                    event_ts,
                    event_ts + _random_delay(rng),
                    gain,
                    cost,
                )
            )
    return requests


def _generate_predictions(rng, ids):
    predictions = []
    classes = ["a", "b", "c", "", "A"]
    sizes = {
        (1, "tree"): 330,
        (1, "Tree"): 21,
        (1, "stuck"): 30,
        (2, "mute"): 4,
        (2, "sure"): 11,
    }
    for (stream_id, model), size in (sizes | {(3, "tree"): 60}).items():
        for _ in range(size):
            label = "a" if model == "sure" else rng.choice([*classes, None])
            noisy_label = rng.choice(
                [label, label, rng.choice([*classes, "never", None])]
            )
            predicted = {"stuck": "b", "mute": None, "sure": "a"}.get(
                model, noisy_label
            )
            predictions.append(
                (next(ids), stream_id, model, _random_timestamp(rng), label, predicted)
            )
    return predictions


def _generate_vectors(rng):
    vectors = [
        (-1, None, 1),
        (-2, [], 2),
        (-3, [9.0] * 9, None),
        (-4, [0.0, 1.0, *[nan] * 5], 0),
    ]
    for vector_id in range(60):
        values = [
            rng.gauss(vector_id % 3, 1),
            1.0,
            rng.random(),
            rng.random(),
            rng.random(),
        ]
        vector = _inject_missing_values(rng, values, 0.1)[: rng.randrange(2, 6)]
        vectors.append((vector_id, vector, vector_id % 3))
    return vectors
