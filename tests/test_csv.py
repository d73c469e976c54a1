"""Tests for CSV ingestion. All records are synthetic, and some are intentionally malformed."""

import csv
import gzip
from datetime import date
from pathlib import Path

import pytest

from bounceback.cli import main
from bounceback.columns import ENCOUNTER, EXTRACT, FEATURE_TABLE, LABEL
from bounceback.operators.frames import literal_frame
from bounceback.sources.csv_files import CsvStyle, read_csv_as_strings, write_csv
from bounceback.sources.schemas import to_ddl
from bounceback.streaming.deliveries import get_quarantine_table, run_csv_import
from tests.support import (
    assert_same_rows,
    get_published_folder,
    collect_rows,
    get_stage_metrics,
)

TEXTS = (
    " padded ",
    'a, "quoted" b',
    '"',
    "one\ntwo\r\nthree\rfour",
    "back\\slash\\",
    "#1",
    "Gériatrie",
    "null",
    " ",
)


def write_csv_delivery(
    path: Path, rows: list[dict], columns=tuple(EXTRACT), line_end="\r\n"
) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        writer = csv.DictWriter(file, columns, lineterminator=line_end)
        writer.writeheader()
        writer.writerows(rows)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [
        {ENCOUNTER: n, "sex": text, "admit_date": "02/3/19", "avg_los": 0.1 * n}
        for n, text in enumerate(TEXTS)
    ]
    write_csv_delivery(tmp_path / "in" / "a.csv", rows)
    imported_df = run_csv_import(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert dict(imported_df.dtypes) == FEATURE_TABLE
    assert_same_rows(
        collect_rows(
            imported_df.select(ENCOUNTER, "sex", "admit_date", "avg_los", "lace")
        ),
        [(n, text, date(2019, 2, 3), 0.1 * n, None) for n, text in enumerate(TEXTS)],
    )
    write_csv(imported_df, str(tmp_path / "export"))
    assert_same_rows(
        collect_rows(
            run_csv_import(spark, str(tmp_path / "export"), str(tmp_path / "again"))
        ),
        collect_rows(imported_df),
    )


def test_invalid_rows_are_quarantined_and_import_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    invalid_fields = {
        2: {"admit_date": "2/30/18"},
        3: {"discharge_date": "###"},
        4: {"age": "old"},
    }
    invalid_rows = [
        {ENCOUNTER: key, **fields} for key, fields in invalid_fields.items()
    ]
    write_csv_delivery(
        input_dir / "a.csv", [{ENCOUNTER: 1}, {ENCOUNTER: 1}, *invalid_rows]
    )
    run_csv_import(spark, str(input_dir), output_dir)
    write_csv_delivery(input_dir / "b.csv", [{ENCOUNTER: 5}])
    for _ in range(2):
        assert_same_rows(
            collect_rows(
                run_csv_import(spark, str(input_dir), output_dir).select(ENCOUNTER)
            ),
            [(1,), (1,), (5,)],
        )
    rejected_df = (
        get_quarantine_table(spark, output_dir)
        .read()
        .selectExpr(ENCOUNTER, "reject_reason", "right(source_file, 5)")
    )
    reasons = {
        2: "unreadable admit_date",
        3: "unreadable discharge_date",
        4: "malformed record",
    }
    assert_same_rows(
        collect_rows(rejected_df),
        [(key, reason, "a.csv") for key, reason in reasons.items()],
    )


def test_file_with_invalid_header_is_quarantined_while_others_load(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_csv_delivery(input_dir / "a.csv", [{ENCOUNTER: 1}], columns=sorted(EXTRACT))
    assert run_csv_import(spark, str(input_dir), output_dir).isEmpty()
    write_csv_delivery(
        input_dir / "b.csv", [{ENCOUNTER: 2}], columns=list(EXTRACT)[:-1]
    )
    write_csv_delivery(input_dir / "c.csv", [{ENCOUNTER: 3}])
    assert collect_rows(
        run_csv_import(spark, str(input_dir), output_dir).select(ENCOUNTER)
    ) == [(3,)]
    rejected_df = (
        get_quarantine_table(spark, output_dir)
        .read()
        .selectExpr("right(source_file, 5)", "left(reject_reason, 23)")
    )
    assert sorted(collect_rows(rejected_df)) == [
        (name, "header does not conform") for name in ("a.csv", "b.csv")
    ]


def test_detects_line_ending_header_style_and_compression_per_file(spark, tmp_path):
    input_dir = tmp_path / "in"
    pascal_case_columns = [name.title().replace("_", "") for name in EXTRACT]
    write_csv_delivery(
        input_dir / "a [1] 50%.csv",
        [{"EncounterKey": 1, "Sex": TEXTS[3], "Depression": 1}],
        pascal_case_columns,
    )
    write_csv_delivery(
        input_dir / "b.csv",
        [{ENCOUNTER: 2, "sex": TEXTS[3], "depression": 1}],
        line_end="\n",
    )
    (input_dir / "c.csv.gz").write_bytes(
        gzip.compress((input_dir / "b.csv").read_bytes())
    )
    imported_df = run_csv_import(spark, str(input_dir), str(tmp_path / "out"))
    assert sorted(collect_rows(imported_df.select(ENCOUNTER, "sex", "depression"))) == [
        (n, TEXTS[3], 1) for n in (1, 2, 2)
    ]


def test_imports_all_rows_from_1000_files_with_mixed_line_endings(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    for n in range(1000):
        row = {ENCOUNTER: n, "sex": TEXTS[n % len(TEXTS)], "depression": n % 2}
        write_csv_delivery(
            input_dir / f"part {n}%.csv",
            [row],
            line_end=("\r\n", "\n", "\n", "\r")[n % 4],
        )
    (input_dir / "no [table].csv").write_bytes(
        bytes(range(256)) * 9 + b"\n" + b"," * 100_000
    )
    (input_dir / "nothing.csv").touch()
    imported_df = run_csv_import(spark, str(input_dir), output_dir).select(
        ENCOUNTER, "sex", "depression"
    )
    assert sorted(collect_rows(imported_df)) == [
        (n, TEXTS[n % len(TEXTS)], n % 2) for n in range(1000)
    ]
    [(file, reason)] = collect_rows(
        get_quarantine_table(spark, output_dir)
        .read()
        .select("source_file", "reject_reason")
    )
    assert "table" in file and reason.startswith("header does not conform")


def test_long_header_is_not_truncated(spark, tmp_path):
    columns = [
        'four\nshort\r\nlines,\n"quoted"',
        "y" * 200_000,
        *(f"{n:03}{'x' * 500}" for n in range(240)),
    ]
    write_csv_delivery(
        tmp_path / "wide.csv", [dict.fromkeys(columns, "last\r")], columns
    )
    df = read_csv_as_strings(spark, str(tmp_path))
    assert df.columns == columns and collect_rows(df) == [("last\r",) * len(columns)]


def test_tasks_read_header_without_full_file_scan(spark, tmp_path):
    (tmp_path / "long.csv").write_text("a,b\n" + "some,fields\n" * 100_000)
    metrics_before = get_stage_metrics(spark)
    original_conf = spark.conf.getAll
    assert read_csv_as_strings(spark, str(tmp_path)).columns == ["a", "b"]
    assert (
        0 < (get_stage_metrics(spark) - metrics_before).total() < 100
        and spark.conf.getAll == original_conf
    )


def test_date_round_trip_never_changes_century(spark, tmp_path):
    admit_dates = {1: date(1999, 12, 31), 2: date(2000, 1, 1), 3: date(2100, 1, 1)}
    rows = [
        [{ENCOUNTER: key, "admit_date": day}.get(name) for name in FEATURE_TABLE]
        for key, day in admit_dates.items()
    ]
    source_df = literal_frame(spark, rows, to_ddl(FEATURE_TABLE))
    write_csv(source_df, str(tmp_path / "short"))
    imported_df = run_csv_import(spark, str(tmp_path / "short"), str(tmp_path / "out"))
    assert collect_rows(imported_df.select(ENCOUNTER, "admit_date")) == [
        (2, admit_dates[2])
    ]
    rejected_df = (
        get_quarantine_table(spark, str(tmp_path / "out")).read().select("admit_date")
    )
    assert sorted(collect_rows(rejected_df)) == [("1/1/2100",), ("12/31/1999",)]
    write_csv(source_df, str(tmp_path / "iso"), CsvStyle("iso"))
    iso_df = read_csv_as_strings(spark, str(tmp_path / "iso")).select("admit_date")
    assert sorted(collect_rows(iso_df)) == [
        (day.isoformat(),) for day in admit_dates.values()
    ]


def test_explore_profiles_table_after_two_imports(spark, tmp_path):
    for number in (1, 2):
        write_csv_delivery(
            tmp_path / "in" / f"{number}.csv",
            [{ENCOUNTER: number, LABEL: number - 1}] * number,
        )
        main(["import-csv", str(tmp_path / "in"), str(tmp_path / "imported")])
    main(["explore", str(tmp_path / "imported" / "extract"), str(tmp_path / "report")])
    overview_df = spark.read.parquet(
        str(get_published_folder(tmp_path / "report" / "overview"))
    )
    assert collect_rows(overview_df.select("row_count", "distinct_row_count")) == [
        (3, 2)
    ]
