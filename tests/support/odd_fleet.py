"""A small synthetic fleet dataset that covers edge cases, including malformed messages.

Timestamps cluster around the epoch and around midnights, on a grid that often puts intervals exactly on a boundary.
The data is skewed: one motor has over a third of all rows.
"""

import gzip
import json
import random
from math import inf, nan

from rotorwatch.domain import FEATURES
from tests.support import wire
from tests.support.tables import write_tables

MOTORS = ["hot", "hot", "hot", "hot", "HOT", "hot ", "", 'bay/"7"', "\U0001f300", "～"]
METRIC_NAMES = [*FEATURES, "Speed", "temp ", "", "drehmoment-ü"]
MIDNIGHTS = [0, 1_741_392_000_000, 1_741_824_000_000, 1_741_910_400_000]
EDGE_CASE_NUMBERS = [None, nan, inf, -inf, 0.0, -1.0]
TYPICAL_VALUES_BY_STATE = [
    [1500, 230, 5, 40, 60, 0.5],
    [1400, 180, 12, 50, 65, 0.75],
    [10, 228, 20, 60, 75, 1],
]
REASONS = {1: "Found BAD_POWER_SUPPLY.", 2: "Found ROTOR_LOCK."}


def _generate_timestamp(rng, max_offset_s=90):
    return (
        rng.choice(MIDNIGHTS)
        + 1000 * rng.randint(-max_offset_s, max_offset_s)
        + rng.choice([0, 0, 0, 1, -1])
    )


def _generate_state(rng, motor_id, timestamp_ms):
    """Return a state that is constant per motor and 33-second bucket, apart from random noise."""
    return (
        rng.randrange(3)
        if rng.random() < 0.1
        else random.Random(f"{motor_id}{timestamp_ms // 33_000}").choice([0, 0, 1, 2])
    )


def _generate_feature_values(rng, state):
    return [
        baseline * (1 + rng.randint(-4, 4) / 128)
        for baseline in TYPICAL_VALUES_BY_STATE[state]
    ]


def _generate_payload(rng, motor_id, arrival_ms):
    metrics = [
        {"name": name, "type": "DOUBLE", "double_value": value}
        for name, value in zip(
            FEATURES,
            _generate_feature_values(rng, _generate_state(rng, motor_id, arrival_ms)),
        )
        if rng.random() < 0.95
    ]
    while rng.random() < 0.3:
        edge_case_metric = {
            "name": rng.choice(METRIC_NAMES),
            "type": rng.choice(wire.METRIC_TYPES),
            "double_value": rng.choice([*EDGE_CASE_NUMBERS, 1e300, 16777217.0]),
            "float_value": rng.choice([*EDGE_CASE_NUMBERS, 1.5]),
            "long_value": rng.choice([None, 0, -(2**63)]),
            "int_value": rng.choice([None, 0, -7]),
            "bool_value": rng.choice([None, False, True]),
            "string_value": rng.choice([None, "", "点検"]),
            "bytes_value": rng.choice([None, b"", b"\xff"]),
        }
        metrics.insert(rng.randint(0, len(metrics)), edge_case_metric)
    delay_ms = rng.choice(
        [0, 0, 0, 1000, 1000, 60_000, 60_001, 600_000, 600_001, -600_000, -600_001]
    )
    gps = {
        "latitude": rng.choice([0.0, 48.1]),
        "longitude": rng.random(),
        "status": rng.choice([None, 1, 4]),
    }
    return {
        "millis": (
            rng.choice([None, 0, -1, 4 * 10**12])
            if rng.random() < 0.05
            else arrival_ms - delay_ms
        ),
        "gps": gps if rng.random() < 0.02 else None,
        "metrics": metrics if rng.random() < 0.97 else [],
        "body": rng.choice([None, None, b"", b"log"]),
    }


def _generate_messages(rng, count):
    """Generate (id, arrival_ms, motor_id, payload) rows, including redeliveries. IDs are not in arrival order."""
    messages = []
    while len(messages) < count:
        if messages and rng.random() < 0.15:
            arrival_ms, motor_id, payload = rng.choice(messages[-20:])
            messages.append(
                (
                    arrival_ms + rng.choice([0, 1, 400_000, 600_000, 600_001]),
                    motor_id,
                    payload,
                )
            )
        else:
            arrival_ms = _generate_timestamp(rng)
            motor_id = rng.choice([*MOTORS, None])
            messages.append(
                (arrival_ms, motor_id, _generate_payload(rng, motor_id, arrival_ms))
            )
    return [
        (message_id, *row)
        for message_id, row in zip(rng.sample(range(-count, 2**60), count), messages)
    ]


def _generate_payload_bytes(rng, payload):
    plain = wire.encode(payload)
    gzipped = gzip.compress(plain, mtime=0)
    if rng.random() < 0.9:
        return rng.choice([plain, plain, gzipped])
    with_extension = wire.encode_varint(77 * 8) + wire.encode_varint(1) + plain
    missing_type = plain + wire.encode({"metrics": [{"name": "temp"}]})
    double_gzipped = gzip.compress(gzipped, mtime=0)
    return rng.choice(
        [
            None,
            b"",
            plain[:-2],
            gzipped[:-3],
            gzipped[:-8] + bytes(8),
            double_gzipped,
            b"{}",
            with_extension,
            missing_type,
        ]
    )


def _generate_telemetry(rng):
    readings = {}
    for _ in range(2500):
        motor_id = rng.choice(MOTORS)
        timestamp_ms = _generate_timestamp(rng, rng.choice([90, 90, 90, 1000]))
        for name, value in zip(
            METRIC_NAMES,
            [
                *_generate_feature_values(
                    rng, _generate_state(rng, motor_id, timestamp_ms)
                ),
                1,
                2,
                3,
                4,
            ],
        ):
            if rng.random() < (0.95 if name in FEATURES else 0.05):
                is_stuck = (
                    name == "temp"
                    and timestamp_ms % 80_000 > 15_000
                    or name == "noise"
                    and motor_id == "HOT"
                )
                value = 41.1 if is_stuck else value * rng.uniform(0.99, 1.01)
                readings[timestamp_ms, motor_id, name] = (
                    rng.choice([*EDGE_CASE_NUMBERS, 3e9])
                    if rng.random() < 0.02
                    else value
                )
    readings[5, "without features", "state"] = None
    readings[-86_400_001, "one reading", "vibration"] = 0.25
    readings[5 * 10**12, "hot", "vibration"] = 2.5
    return [(*key, value) for key, value in readings.items()]


def _generate_training_lines(rng):
    label_formats = ["{}", "{}", "{}.0", "+{}.", "{}e0"]
    edge_case_values = [
        "",
        "NaN",
        "1,5",
        "1e999",
        "0x10",
        "1d",
        "1\t",
        ".",
        "1e",
        "٣",
        ".5",
        "-0",
        "7.:V",
        "1E+2",
    ]
    # The malformed lines are synthetic test data.
    lines = [
        "\N{BYTE ORDER MARK}0 a b 3:1 4:1 5:1 6:1 7:1 8:1",
        "0 a b 3:1 4:1 5:1 6:1 7:1 1",
    ]
    lines += ["", "label a b c d e f g h"]
    while len(lines) < 900:
        state = rng.choice([0, 0, 1, 2, 2, 2])
        values = _generate_feature_values(rng, state)
        if rng.random() < 0.08:
            values[rng.randrange(6)] = rng.choice(edge_case_values)
        line = " ".join(
            [
                rng.choice(label_formats).format(state),
                "t:1",
                "",
                *(f"k:{value}" for value in values),
            ]
        )
        malformed_lines = [
            " " + line,
            line + " ",
            line + " a remark",
            line.replace(" ", "\t"),
            line[:20],
            "3" + line[1:],
        ]
        lines.append(rng.choice(malformed_lines) if rng.random() < 0.06 else line)
        if rng.random() < 0.02:
            lines.append(rng.choice("012") + line[line.index(" ") :])
    file_names = [
        "a.txt",
        "_hidden",
        "007",
        "x=y +%20ü#?*.gz",
        "long" * 100,
        "a._COPYING_",
        "..",
        "b.gz",
    ]
    return [
        (7 * index - 500, rng.choice(file_names), line)
        for index, line in enumerate(lines)
    ]


def _generate_predictions(rng):
    rows = []
    for _ in range(3000):
        motor_id = rng.choice([*MOTORS, None])
        arrival_ms = _generate_timestamp(rng)
        state = (
            rng.choice([None, -1, 3])
            if rng.random() < 0.03
            else _generate_state(rng, motor_id, arrival_ms)
        )
        millis = rng.choice([arrival_ms, arrival_ms, arrival_ms - 1000, None, -5])
        rows += [(motor_id, arrival_ms, millis, state)] * rng.choice([1, 1, 2])
    return rows


def make_alert_row(motor_id, timestamp_ms, state=1, start=None, end=None):
    """Build a (topic, payload) row for the alert log."""
    start = timestamp_ms if start is None else start
    details = {
        "reason": REASONS[state],
        "start": start,
        "end": start + 1000 if end is None else end,
    }
    return f"{motor_id}/alerts", json.dumps(
        {"id": "x", "timestamp": timestamp_ms, "details": details}
    )


def _generate_alert_log(rng):
    rows = []
    for _ in range(300):
        timestamp_ms = _generate_timestamp(rng, 200)
        start = timestamp_ms - timestamp_ms % 600_000 + 600_000 * rng.randint(-150, 150)
        duration_ms = 600_000 * rng.choice([1, 2, 3, 6, 12, 30])
        motor_id, state = rng.choice([*MOTORS, "x/alerts"]), rng.choice([1, 2])
        topic, payload = make_alert_row(
            motor_id, timestamp_ms, state, start, start + duration_ms
        )
        # The malformed messages are synthetic test data.
        malformed_payloads = [
            None,
            "",
            payload[:-1],
            payload + "}",
            payload + " x",
            f"{payload},{payload}",
            f"[{payload}]",
            f"\n {payload}\t",
            payload.replace('"', "'"),
            payload.replace(f": {timestamp_ms}", f": {timestamp_ms}.0"),
            payload.replace(f": {timestamp_ms}", f': "{timestamp_ms}"'),
            payload.replace(f": {timestamp_ms}", f": {2**63}"),
            payload.replace("timestamp", "Timestamp"),
            payload.replace("Found", "ROTOR_LOCK or BAD_POWER_SUPPLY"),
            payload.replace('"Found', '["Found').replace('."', '."]'),
            payload.replace('"start"', '"begin"'),
            payload.replace('"id": "x"', '"note": {"a": ["ü", null]}'),
            payload.lower(),
            make_alert_row("", timestamp_ms, 1, start, start)[1],
        ]
        rows += [(topic, payload)] * rng.choice([1, 1, 2])
        rows += [
            (
                rng.choice([topic] * 6 + ["alerts", topic + " "]),
                rng.choice(malformed_payloads),
            )
        ] * (rng.random() < 0.4)
    for edge_index in range(12):
        neighbours = [f"chain-{(edge_index + end) * 5 % 13}" for end in (0, 1)]
        rows += [
            make_alert_row(motor_id, (10 * edge_index + slot) * 10_000)
            for motor_id in neighbours
            for slot in range(3)
        ]
    rows += [
        make_alert_row("hot", timestamp_ms)
        for timestamp_ms in (2**62, -(2**62), -(2**63))
    ]
    return [*rows, make_alert_row("hot", 2**63 - 1, 1, 2**63 - 2, 2**63 - 1)]


def build_small_forests():
    """Build node rows for two forests that classify the three typical states, with slightly different trees."""
    rows = []
    for model_name, threshold_offset in (("deployed", 0), ("candidate", 1.5)):
        for tree_no in range(9):
            voltage_threshold = 174.375 + 1.40625 * tree_no + 3 * threshold_offset
            nodes = [
                (1, 0, 700.0, 0),
                (2, -1, 0.0, 2),
                (3, 1, voltage_threshold, 0),
                (6, -1, 0.0, 1),
            ]
            nodes += [
                (
                    7,
                    2 + tree_no % 4,
                    float(TYPICAL_VALUES_BY_STATE[1][2 + tree_no % 4]),
                    0,
                ),
                (14, -1, 0.0, 0),
                (15, -1, 0.0, 1),
            ]
            rows += [(model_name, tree_no, *node) for node in nodes]
        rows.append((model_name, 9, 1, -1, 0.0, 1))
    return rows


def write_edge_case_fleet(folder, seed=1):
    """Write all input tables and return their folder."""
    rng = random.Random(seed)
    snapshot_keys = {
        (rng.choice([*MOTORS[3:8], "retired", None]), _generate_timestamp(rng))
        for _ in range(9)
    }
    return write_tables(
        folder,
        ingest_messages=[
            (*row, _generate_payload_bytes(rng, payload))
            for *row, payload in _generate_messages(rng, 2500)
        ],
        payload_archive=[
            {
                "payload_id": payload_id,
                "arrival_ms": arrival_ms,
                "motor_id": motor_id,
                **payload,
            }
            for payload_id, arrival_ms, motor_id, payload in _generate_messages(
                rng, 2500
            )
        ],
        telemetry=_generate_telemetry(rng),
        training_lines=_generate_training_lines(rng),
        gateway_predictions=_generate_predictions(rng),
        scheduler_snapshots=[
            (*key, rng.random() < 0.5, rng.randrange(3), rng.randrange(4))
            for key in sorted(snapshot_keys, key=repr)
        ],
        alert_log=_generate_alert_log(rng),
        saved_forests=build_small_forests(),
        wear_alerts=_generate_alert_log(rng),
    )
