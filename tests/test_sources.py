"""Tests for CSV deliveries, output directories and keyed tables. The malformed CSV data is synthetic."""

from __future__ import annotations

import csv
import gzip
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gatecast.flights import SOURCE_COLUMNS, SOURCE_TYPES
from gatecast.plans import deliveries, evaluation, ingestion
from gatecast.sources.csv_fields import HEADER
from gatecast.sources.csv_files import (
    export_flights,
    read_delivery,
    read_export,
    read_lines,
)
from gatecast.sources.csv_lines import check_headers, load_with_quarantine
from gatecast.sources.keyed_table import KeyedTable
from gatecast.sources.tables import SCHEMAS, read_table
from gatecast.streaming.ingest import CsvIngestJob
from tests.awkward_tables import VALID_LINE, make_line_with_field
from tests.support import (
    assert_same_rows,
    get_bytes_read,
    collect_sorted_rows,
    session_settings,
)

SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "2000"}


def write_files(directory: Path, **files: list[str]) -> str:
    directory.mkdir()
    for name, lines in files.items():
        (directory / f"{name}.csv").write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def make_line_table(spark, files: dict[str, list[str]]):
    lines = [
        (name, line_no, text)
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    return spark.createDataFrame(
        [(line_id, *line) for line_id, line in enumerate(lines)],
        SCHEMAS["flight_lines"],
    )


def test_invalid_value_nulls_only_its_own_field(spark, tmp_path):
    int_cases = {"0005": 5, "+12": 12, "-3": -3, '"7"': 7, "2147483647": 2147483647}
    int_cases |= dict.fromkeys(
        ["", '""', "12.0", "NA", " 12", "12 ", "2147483648", "1e3"]
    )
    str_cases = {
        '"a,b"': "a,b",
        '"a ""b"""': 'a "b"',
        " x ": " x ",
        '"\\"': "\\",
        '""': None,
        "": None,
        "é": "é",
    }
    for column, cases in (("distance", int_cases), ("tail_number", str_cases)):
        files = {
            str(i): [HEADER, make_line_with_field(column, text)]
            for i, text in enumerate(cases)
        }
        flights = read_delivery(spark, write_files(tmp_path / column, **files)).flights
        expected = [(f"{i}.csv", value, 1015) for i, value in enumerate(cases.values())]
        assert_same_rows(
            flights.select("file_name", column, "scheduled_arrival"), expected
        )
    assert flights.dtypes == [("file_name", "string"), *SOURCE_TYPES.items()]


def test_keeps_short_long_and_duplicate_lines_and_drops_blank_lines(spark, tmp_path):
    lines = [
        HEADER.upper(),
        "2020,1",
        "",
        "   ",
        VALID_LINE + ",9,9",
        HEADER.upper(),
        VALID_LINE,
        VALID_LINE,
    ]
    flights = read_delivery(spark, write_files(tmp_path / "in", a=lines)).flights
    expected = [(2020, None), (None, "AIRLINE"), *[(2023, "QV7")] * 3]
    assert_same_rows(flights.select("year", "airline"), expected)


def test_invalid_header_rejects_every_split_of_its_file(spark, tmp_path):
    body = [VALID_LINE, HEADER] * 50
    swapped = HEADER.replace("diverted,cancelled", "cancelled,diverted")
    path = write_files(
        tmp_path / "in",
        good=[HEADER, *body],
        swapped=[swapped, *body],
        headless=body,
        blank=["", HEADER, *body],
    )
    Path(path, "zipped.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\r\n{VALID_LINE}\r\n".encode())
    )
    with session_settings(spark, SMALL_SPLIT_SETTINGS):
        flights = deliveries.csv_scan(spark, path, str(tmp_path / "out"))
        assert collect_sorted_rows(flights.groupBy("file_name").count()) == [
            ("good.csv", 100),
            ("zipped.csv.gz", 1),
        ]
    rejected = spark.read.parquet(f"{tmp_path}/out/rejected_files").select("file_name")
    assert collect_sorted_rows(rejected) == [
        ("blank.csv",),
        ("headless.csv",),
        ("swapped.csv",),
    ]


def test_readers_handle_edge_case_files_and_special_characters_consistently(
    spark, tmp_path
):
    long_name = "遅" * 80
    edge_cases = [
        "\t",
        make_line_with_field("cancelled", "１"),
        make_line_with_field("cancelled", "1\t"),
        make_line_with_field("airline", "Q\rV"),
    ]
    files = {
        long_name: [HEADER, *edge_cases],
        "marked": ["\ufeff" + HEADER, VALID_LINE],
    }
    files |= {"_late": [HEADER, VALID_LINE], "empty": []}
    path = write_files(tmp_path / "in", **files)
    Path(path, "_SUCCESS").touch()
    expected_flights = [
        (None, None, None),
        (2023, "QV7", None),
        (2023, "QV7", None),
        (2023, "Q\rV", 0),
    ]
    expected_rejected = [
        ("marked.csv", "bad_header"),
        ("_late.csv", "hidden_name"),
        ("empty.csv", "empty"),
    ]

    batch = read_delivery(spark, path)
    stream = CsvIngestJob(spark, str(tmp_path / "stream"))
    stream.start(path).awaitTermination()
    for flights, rejected in (
        (batch.flights, batch.rejected_files),
        (stream.flights(), stream.rejected_files()),
    ):
        expected = [(f"{long_name}.csv", *row) for row in expected_flights]
        assert_same_rows(
            flights.select("file_name", "year", "airline", "cancelled"), expected
        )
        assert_same_rows(rejected.select("file_name", "reason"), expected_rejected)

    lines = make_line_table(
        spark, {name: files[name] for name in (long_name, "marked")}
    )
    statuses = check_headers(lines).select("file_name", "status")
    assert_same_rows(statuses, [(long_name, "ok"), ("marked", "different_columns")])
    valid_flights, quarantine = load_with_quarantine(lines, str(tmp_path / "strict"))
    assert (
        collect_sorted_rows(valid_flights.select("year", "airline", "cancelled"))
        == expected_flights[-1:]
    )
    expected_reasons = [
        ("too_few_fields", None),
        *[("bad_integer", "cancelled"), ("bad_header", None)] * 2,
    ]
    assert_same_rows(quarantine.select("reason", "bad_column"), expected_reasons)


def test_validates_headers_on_filesystem_accessible_only_through_spark(spark, tmp_path):
    path = write_files(
        tmp_path / "in", good=[HEADER, VALID_LINE], bad=[VALID_LINE, VALID_LINE]
    )
    Path(path, "a b.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{VALID_LINE}".encode())
    )
    with session_settings(
        spark, {"fs.viewfs.mounttable.store.link./in": f"file://{tmp_path}"}
    ):
        delivery = read_delivery(spark, "viewfs://store/in/in")
        assert collect_sorted_rows(delivery.flights.select("file_name")) == [
            ("a b.csv.gz",),
            ("good.csv",),
        ]
    assert collect_sorted_rows(
        delivery.rejected_files.select("file_name", "reason")
    ) == [("bad.csv", "bad_header")]


def test_scans_accepted_files_once_and_skips_rejected_files(spark, tmp_path):
    path = write_files(
        tmp_path / "in",
        good=[HEADER, *[VALID_LINE] * 30_000],
        bad=[VALID_LINE] * 30_000,
    )
    bytes_before = get_bytes_read(spark)
    assert read_delivery(spark, path).flights.filter("distance = 310").count() == 30_000
    assert (
        1
        <= (get_bytes_read(spark) - bytes_before)
        / Path(path, "good.csv").stat().st_size
        < 1.1
    )


def test_raw_conversion_reorders_columns_and_derives_labels_from_delay_minutes(
    spark, tmp_path
):
    record = dict(
        zip(SOURCE_COLUMNS, make_line_with_field("cancellation_reason", "C").split(","))
    )
    raw_columns = [
        name for name in reversed(SOURCE_COLUMNS) if not name.endswith("_index")
    ]
    records = [record, record | {"arrival_delay": "", "cancellation_reason": "c"}]
    raw_lines = [
        ",".join(raw_columns).upper(),
        *(",".join(row[name] for name in raw_columns) for row in records),
    ]
    files = {
        "raw": raw_lines,
        "full": [HEADER, " ", VALID_LINE],
        "other": [HEADER + ",gate", VALID_LINE],
    }
    make_line_table(spark, files).write.parquet(f"{tmp_path}/flight_lines.parquet")

    converted = ingestion.raw_delivery_conversion(
        spark, str(tmp_path), str(tmp_path), late_minutes=5
    )
    assert_same_rows(
        converted.select(
            "labels_derived",
            "departure_delay_index",
            "arrival_delay_index",
            "cancellation_reason",
        ),
        [(True, 1, 0, 3), (True, 1, None, None), (False, 0, 0, None)],
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/rejected_files")) == [
        ("other",)
    ]
    written = read_delivery(spark, f"{tmp_path}/converted_flights")
    assert_same_rows(
        written.flights.drop("file_name"), converted.select(*SOURCE_COLUMNS)
    )
    assert written.rejected_files.isEmpty()


def test_repair_replaces_only_resolved_airport_codes(spark, awkward_dir, tmp_path):
    resolved = ingestion.airport_code_repair(spark, awkward_dir, str(tmp_path))
    airport_by_code = dict(resolved.select("code", "airport").dropna().collect())
    flights = read_table(spark, awkward_dir, "flights")
    expected = flights.replace(
        airport_by_code, subset=["origin_airport", "destination_airport"]
    )
    assert airport_by_code
    assert_same_rows(read_table(spark, f"{tmp_path}/repaired", "flights"), expected)


def test_reads_subdirectories_without_partition_discovery(spark, tmp_path):
    write_files(tmp_path / "year=1999", a=[HEADER, VALID_LINE])
    write_files(tmp_path / "late", b=[HEADER, VALID_LINE])
    flights = read_delivery(spark, str(tmp_path)).flights
    assert collect_sorted_rows(flights.select("file_name", "year")) == [
        ("a.csv", 2023),
        ("b.csv", 2023),
    ]


def test_lines_are_numbered_across_splits(spark, tmp_path):
    numbers = [str(number) for number in range(1, 3001)]
    with session_settings(spark, SMALL_SPLIT_SETTINGS):
        lines = read_lines(
            spark,
            write_files(tmp_path / "in", a=numbers, b=numbers[:5], c=numbers[:700]),
        ).collect()
    assert len({line.line_id for line in lines}) == 3705
    assert all(line.line_no == int(line.line_text) for line in lines)


def test_strict_load_quarantines_invalid_lines_and_overwrites_on_rerun(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    deliveries.inspect_delivery(
        spark, write_files(tmp_path / "old", a=[HEADER, VALID_LINE, "old"]), output_dir
    )
    invalid_lines = [
        "1,2",
        VALID_LINE + ",",
        make_line_with_field("taxi_in", "4.0"),
        make_line_with_field("day", "１２"),
    ]
    valid_lines = [
        VALID_LINE,
        make_line_with_field("tail_number", '"V1, ""spare"""'),
        make_line_with_field("distance", "2000000000"),
    ]
    path = write_files(
        tmp_path / "new",
        a=[HEADER, *invalid_lines, " ", *valid_lines],
        b=["x", VALID_LINE],
    )
    headers = deliveries.inspect_delivery(spark, path, output_dir)

    assert collect_sorted_rows(headers.select("status", "data_lines")) == [
        ("no_header", 1),
        ("ok", 7),
    ]
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/quarantine").select(
            "line_no", "reason", "bad_column", "line_text"
        ),
        [
            (2, "too_few_fields", None, invalid_lines[0]),
            (3, "too_many_fields", None, invalid_lines[1]),
            (4, "bad_integer", "taxi_in", invalid_lines[2]),
            (5, "bad_integer", "day", invalid_lines[3]),
            (1, "bad_header", None, "x"),
            (2, "bad_header", None, VALID_LINE),
        ],
    )
    expected = read_delivery(
        spark, write_files(tmp_path / "clean", a=[HEADER, *valid_lines])
    ).flights
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/flights"), expected.drop("file_name")
    )


def test_parsing_matches_stdlib_csv_on_random_lines(spark, tmp_path):
    rng = random.Random(5)
    fuzz_values = [
        "",
        "0",
        "07",
        "+1",
        "-2",
        "+",
        " 3",
        "4 ",
        "1.5",
        "x",
        "é",
        "9" * 10,
        "\\",
        "#",
        "'",
    ]
    fuzz_values += ['""', '"5"', '"a,""b"']

    def make_random_line() -> str:
        fields = (VALID_LINE.split(",") * 2)[: rng.choice([33] * 6 + [2, 32, 34, 60])]
        return ",".join(
            rng.choice(fuzz_values) if rng.random() < 0.05 else field
            for field in fields
        )

    def parse_field(field: str, dtype: str) -> str | int | None:
        if dtype == "string":
            return field or None
        return (
            int(field)
            if re.fullmatch("[+-]?[0-9]+", field) and abs(int(field)) < 2**31
            else None
        )

    lines = [make_random_line() for _ in range(3000)]
    expected_permissive, expected_strict = [], []
    for fields in csv.reader(lines):
        expected_permissive.append(
            tuple(map(parse_field, [*fields, *[""] * 33], SOURCE_TYPES.values()))
        )
        if len(fields) == 33 and fields.count("") == expected_permissive[-1].count(
            None
        ):
            expected_strict.append(expected_permissive[-1])
    path = write_files(tmp_path / "in", a=[HEADER, *lines])
    assert_same_rows(
        read_delivery(spark, path).flights.drop("file_name"), expected_permissive
    )
    flights, quarantine = load_with_quarantine(
        read_lines(spark, path), str(tmp_path / "out")
    )
    assert_same_rows(flights, expected_strict)
    assert 0 < quarantine.count() == len(lines) - len(expected_strict) < len(lines)


def test_flight_export_round_trips(spark, awkward_dir, tmp_path):
    flights = read_table(spark, awkward_dir, "flights")
    path = str(tmp_path / "export")
    export_flights(flights, path)
    assert_same_rows(read_export(spark, path), flights.select(*SOURCE_COLUMNS))


def test_airport_extract_overwrites_previous_output_and_is_a_valid_delivery(
    spark, small_dir, tmp_path
):
    busiest_extract = ingestion.airport_extract(spark, small_dir, str(tmp_path))
    airport = (
        busiest_extract.groupBy("origin_airport")
        .count()
        .dropna()
        .orderBy("count", "origin_airport")
        .first()[0]
    )
    extract = ingestion.airport_extract(
        spark, small_dir, str(tmp_path), airport=airport
    )
    assert 0 < extract.count() < busiest_extract.count()
    exported = read_delivery(spark, f"{tmp_path}/airport_flights").flights
    assert_same_rows(exported.drop("file_name"), extract.drop("flight_id"))


def test_sink_overwrites_all_partitions_even_in_dynamic_mode(
    spark, awkward_dir, small_dir, tmp_path
):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for data_dir in (awkward_dir, small_dir, small_dir):
            written = evaluation.parquet_sink(spark, data_dir, str(tmp_path))
            assert_same_rows(written, read_table(spark, data_dir, "forecasts"))
    assert len(list(tmp_path.glob("scored_rows/model=*/task=*"))) == 6


@pytest.fixture
def make_rows(spark):
    return lambda *rows: spark.createDataFrame(rows, "k int, v int")


def test_upsert_inserts_updates_and_is_idempotent_per_tag(spark, tmp_path, make_rows):
    table = KeyedTable(spark, str(tmp_path / "a [b]"), "k int, v int", ["k"])
    assert not table.exists() and collect_sorted_rows(table.read()) == []
    table.upsert(make_rows((1, 1), (2, 2)))
    table.upsert(make_rows((2, 0), (3, 3)), tag="delivery 1/a-b")
    table.upsert(make_rows((3, None)))
    table.upsert(make_rows((9, 9)), tag="delivery 1/a-b")
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 0), (3, None)]
    assert collect_sorted_rows(table.read(before="delivery 1/a-b")) == [(1, 1), (2, 2)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path, make_rows):
    table = KeyedTable(spark, str(tmp_path), "k int, v int", ["k"])
    table.upsert(make_rows((1, 1)))
    failing_df = make_rows((1, 5), (2, 5)).withColumn(
        "v", F.when(F.col("k") == 1, 5).otherwise(F.raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, tag="retry")
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    table.upsert(make_rows((2, 2)), tag="retry")
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 2)]


@pytest.mark.parametrize(("order_by", "winner"), [((), 2), (("v",), 9)])
def test_compaction_keeps_latest_row_per_key_and_marks_old_folders_obsolete(
    spark, tmp_path, make_rows, order_by, winner
):
    table = KeyedTable(
        spark, str(tmp_path), "k int, v int", ["k"], order_by, compact_after=2
    )
    for batch_id, value in enumerate((3, 9, 1, 4, 2), 1):
        table.upsert(
            make_rows((0, value), (batch_id, batch_id)), tag=f"batch_{batch_id}"
        )
    assert collect_sorted_rows(table.read()) == [
        (0, winner),
        *((batch_id, batch_id) for batch_id in range(1, 6)),
    ]
    referenced_files = [
        *table.read().inputFiles(),
        *table.read(before="batch_5").inputFiles(),
    ]
    assert len(table.obsolete_folders()) == 3
    assert not any(
        folder in path
        for folder in table.obsolete_folders()
        for path in referenced_files
    )


def test_small_upserts_are_compacted_together_before_old_rows_are_rewritten(
    spark, tmp_path, make_rows
):
    table = KeyedTable(spark, str(tmp_path), "k int, v int", ["k"], compact_after=1)
    files_by_batch = []
    for batch_id in range(8):
        table.upsert(make_rows((-1, batch_id), (batch_id, batch_id)))
        files_by_batch.append(set(table.read().inputFiles()))
    assert (
        files_by_batch[3] < files_by_batch[6]
        and not files_by_batch[3] & files_by_batch[7]
    )
    assert_same_rows(
        table.read(), [(-1, 7), *((batch_id, batch_id) for batch_id in range(8))]
    )
