"""Generate a copy of the input tables with the most extreme skew and edge cases their data contracts allow.

All edge-case values here, including the malformed CSV lines, are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gatecast.flights import (
    CATEGORICAL_FEATURES,
    LABELS,
    NUMERIC_FEATURES,
    SOURCE_COLUMNS,
)
from gatecast.sources.csv_fields import HEADER
from gatecast.sources.tables import SCHEMAS

FILES_PER_TABLE = 3

# The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = (
    "",
    " ",
    "it's",
    'a"b',
    "back\\slash",
    "a,b",
    "a-b",
    "__unknown",
    "null",
    "Ａ",
    "\U0001f6eb",
)
EDGE_CASE_NUMBERS = (0, -1, -250, 2400, 99_999)
EDGE_CASE_SCORES = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.2,
    0.0,
    0.07,
    0.29,
    0.5,
    0.57,
    1.0,
    1.004,
    3.0,
    1e-300,
)
VALID_LINE = "2023,5,1,1,QV7,12,V1,JW4,LZ8,0905,0910,5,0,9,0919,70,68,55,310,1014,4,1015,1018,3,0,0,0,,,,,,"


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    rng = random.Random(7)
    tables = {name: pq.read_table(f"{source_dir}/{name}.parquet") for name in SCHEMAS}
    rows = {name: table.to_pylist() for name, table in tables.items()}
    _inject_flight_edge_cases(rows["flights"], "flight_id", rng)
    _inject_flight_edge_cases(rows["flight_plans"], "plan_id", rng)
    _inject_forecast_edge_cases(rows["forecasts"], rows["flights"], rng)
    _inject_report_edge_cases(rows["outcome_reports"], rows["flight_plans"], rng)
    rows["flight_lines"] += _make_edge_case_lines()
    for name, table in tables.items():
        rng.shuffle(rows[name])
        (target_dir / f"{name}.parquet").mkdir()
        for part in range(FILES_PER_TABLE):
            part_table = pa.Table.from_pylist(
                rows[name][part::FILES_PER_TABLE], table.schema
            )
            pq.write_table(
                part_table, target_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )


def make_line_with_field(column: str, text: str) -> str:
    """Return ``VALID_LINE`` with one field replaced."""
    fields = VALID_LINE.split(",")
    fields[SOURCE_COLUMNS.index(column)] = text
    return ",".join(fields)


def _inject_flight_edge_cases(
    rows: list[dict], key_column: str, rng: random.Random
) -> None:
    """Give a third of the rows identical features to create skew, and add edge-case values and nulls to others."""
    features = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
    hot_row = next(row for row in rows if all(row[name] for name in features)).copy()
    for row in rows:
        if rng.random() < 1 / 3:
            row.update({name: hot_row[name] for name in features})
        elif rng.random() < 0.15:
            row[rng.choice(CATEGORICAL_FEATURES)] = rng.choice(EDGE_CASE_STRINGS)
        elif rng.random() < 0.05:
            row[rng.choice((*NUMERIC_FEATURES, "day", "month"))] = rng.choice(
                EDGE_CASE_NUMBERS
            )
        elif rng.random() < 0.2:
            row[
                rng.choice(
                    [name for name in row if name not in (key_column, "filed_at")]
                )
            ] = None
        if rng.random() < 0.05:
            row["tail_number"] = rng.choice(
                (*EDGE_CASE_STRINGS, "two\nlines", "\r\n", " padded ", '"', "#")
            )


def _inject_forecast_edge_cases(
    rows: list[dict], flights: list[dict], rng: random.Random
) -> None:
    """Assign a third of the rows to one flight, and add models with no labels, one class or a constant score."""
    for row in rows:
        if rng.random() < 1 / 3:
            row["flight_id"] = flights[0]["flight_id"]
        if rng.random() < 0.15:
            row["prediction"] = rng.choice(EDGE_CASE_SCORES)
        if rng.random() < 0.1:
            row["label"] = rng.choice((None, None, 2.0, -1.0, 0.5))
    template = rows[0] | {"flight_id": flights[1]["flight_id"]}
    overrides = [
        {"model": "unlabelled", "label": None},
        {"model": "only zeros", "label": 0.0, "prediction": 0.25},
        {"model": "only/ones", "label": 1.0, "prediction": 0.75},
        {"model": "", "task": "007", "label": 1.0, "prediction": 0.5},
        {"model": "", "task": "007", "label": 0.0, "prediction": 0.5},
        {"model": "", "task": "007", "label": None},
    ]
    rows += [
        template | override | {"forecast_id": -index}
        for index, override in enumerate(overrides * 3, 1)
    ]


def _inject_report_edge_cases(
    rows: list[dict], plans: list[dict], rng: random.Random
) -> None:
    """Add many reports for one plan, many duplicates of one report, and reports at the window boundaries."""
    template = rows[0] | {"withdrawn": False}
    offsets = [timedelta(minutes=rng.randrange(-600, 12_000)) for _ in range(len(rows))]
    boundary_offsets = [
        timedelta(days=days, microseconds=micros)
        for days in (0, 7)
        for micros in (-1, 0, 1)
    ]
    plan_offsets = [(plans[0], offset) for offset in offsets] + list(
        zip(plans[1:], boundary_offsets * 8)
    )
    for index, (plan, offset) in enumerate(plan_offsets, 1):
        labels = {label: rng.choice((0, 1)) for label in LABELS}
        overrides = {
            "plan_id": plan["plan_id"],
            "reported_at": plan["filed_at"] + offset,
        }
        rows.append(template | labels | overrides | {"report_id": -index})
    rows += [rows[1]] * (len(rows) // 2)


def _make_edge_case_lines() -> list[dict]:
    integers = (
        "+7",
        "-0",
        "2147483647",
        "2147483648",
        "-2147483648",
        "0000000000005",
        "7 ",
        "７",
        "-",
        "1e3",
        '"8"',
    )
    strings = (
        '""',
        '"a,b"',
        '"say ""hi"", twice"',
        " x ",
        "back\\",
        '"back\\"',
        "#",
        "a\rb",
    )
    body = [
        *(make_line_with_field("distance", text) for text in integers),
        *(make_line_with_field("tail_number", text) for text in strings),
        *("\t", "\r", VALID_LINE + "\r"),
        *(
            "",
            "  ",
            ",",
            "#note",
            VALID_LINE[:-1],
            VALID_LINE + ",",
            VALID_LINE + " ",
            HEADER,
            VALID_LINE,
            VALID_LINE,
        ),
    ]
    files = {
        "odd name+[1]=%20*é.csv": [HEADER.title(), *body],
        "遅" * 300: [HEADER, VALID_LINE],
        "_late/.csv": [HEADER, VALID_LINE],
        "marked.csv": ["\ufeff" + HEADER, VALID_LINE],
        "blank first.csv": ["", HEADER, VALID_LINE],
        "padded header.csv": [HEADER + " ", VALID_LINE],
        "repeated name.csv": [HEADER + ",year", VALID_LINE],
        "quoted header.csv": [
            ",".join(f'"{name}"' for name in SOURCE_COLUMNS),
            VALID_LINE,
        ],
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, 5)
    ]
    return [
        {"line_id": -index, "file_name": name, "line_no": line_no, "line_text": text}
        for index, (name, line_no, text) in enumerate(lines, 1)
    ]
