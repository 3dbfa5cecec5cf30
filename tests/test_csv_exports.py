"""Tests for reading and loading CSV exports. The malformed files are synthetic."""

import random
import re

import pytest

from tests.support.comparing import (
    assert_same_rows,
    read_in_file_order,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.rows import make_csv_text, make_exports, make_sale
from tillhouse.plans import jobs, staging
from tillhouse.plans.tables import STAGING
from tillhouse.schema import SALE_COLUMNS
from tillhouse.sources.csv_exports import read_exports, validate_exports
from tillhouse.sources.tables import read_export_files

HEADER = make_csv_text([])


def reference_parse_csv(text: str) -> list[list[str]]:
    """Parse the export CSV dialect one character at a time."""
    text = text.removeprefix("\ufeff")
    records, fields, pos, field_start = [], [""], 0, 0
    record_start, in_quotes = 0, False
    while pos < len(text):
        char, step = text[pos], 1
        if in_quotes and text.startswith('""', pos):
            fields[-1], step = fields[-1] + '"', 2
        elif char == '"' and (in_quotes or pos == field_start):
            in_quotes = not in_quotes
        elif not in_quotes and char == ",":
            fields.append("")
            field_start = pos + 1
        elif not in_quotes and text.startswith(("\n", "\r\n"), pos):
            records += [fields] if pos > record_start else []
            fields, step = [""], 1 if char == "\n" else 2
            record_start = field_start = pos + step
        else:
            fields[-1] += char
        pos += step
    return records + ([fields] if pos > record_start else [])


def is_valid_record(fields: list[str]) -> bool:
    if len(fields) != len(SALE_COLUMNS) or not re.fullmatch(
        r"([+-]?[0-9]+)?", fields[0]
    ):
        return False
    return -(2**63) <= int(fields[0] or 0) < 2**63


def random_export(rng: random.Random) -> str:
    unquoted = ["", "a", " a ", 'a"b', 'a""b', ' "a', "\\", "a\rb", "🐟", "\ufeff", " "]
    quoted = ['""', '"a,b"', '"a\nb"', '"\r\n\r\n"', '""""', '"\\"', '","",\n"""']
    ids = ["1", "", '""', '"-3"', "+4", "9223372036854775807"] * 5 + [
        "9" * 19,
        " 1",
        "x",
        "1.0",
    ]

    def make_record() -> str:
        num_text_fields = rng.choice([49] * 25 + [0, 48, 50])
        return ",".join(
            [rng.choice(ids), *rng.choices(unquoted + quoted, k=num_text_fields)]
        )

    line_endings = ["\n", "\r\n", "\n\n", "\r\n\r\n"]
    body = "".join(
        make_record() + rng.choice(line_endings) for _ in range(rng.randint(1, 4))
    )
    prefix = rng.choice(["", "\ufeff", "\ufeff\n", "\r\n"])
    return prefix + HEADER + body[: len(body) - rng.choice([0, 0, 1, 2, 3, 5])]


def test_csv_parsing_matches_reference_parser(spark, tables_of):
    rng = random.Random(0)
    contents = [random_export(rng) for _ in range(400)]
    data_dir = tables_of(files=make_exports(*(("a", content) for content in contents)))

    expected_validation, expected_rows = [], []
    for file_id, content in enumerate(contents, 1):
        records = reference_parse_csv(content)[1:]
        invalid_positions = [
            pos for pos, fields in enumerate(records, 1) if not is_valid_record(fields)
        ]
        expected_validation.append(
            (
                file_id,
                len(records),
                len(invalid_positions) or None,
                min(invalid_positions, default=None),
            )
        )
        for raw_id, *texts in [] if invalid_positions else records:
            values = [
                int(raw_id) if raw_id else None,
                *(text or None for text in texts),
            ]
            expected_rows.append(dict(zip(SALE_COLUMNS, values)))

    assert len(expected_rows) > 300
    validation_df = jobs.validate_csv_files(spark, data_dir)
    assert (
        collect_sorted_tuples(
            validation_df, "file_id", "record_count", "bad_records", "first_bad_record"
        )
        == expected_validation
    )
    assert_same_rows(jobs.load_csv_nulls(spark, data_dir), expected_rows)


def test_validation_assigns_first_matching_status(spark, tables_of):
    valid_csv = make_csv_text([make_sale()])
    renamed_column_csv = valid_csv.replace("sale_date", "date")
    cases = [
        ("c", None, "unknown_source"),
        ("b", None, "missing"),
        ("b", "wrong,header\n", "empty"),
        ("b", renamed_column_csv + "short\n", "bad_header"),
        ("b", valid_csv.replace("sale_date", "id"), "bad_header"),
        ("b", valid_csv + "short\n", "bad_record"),
        ("a", renamed_column_csv, "ok"),
        ("b", make_csv_text([make_sale()], header=SALE_COLUMNS[::-1]), "ok"),
    ]
    validation_df = jobs.validate_csv_files(
        spark, tables_of(files=make_exports(*(c[:2] for c in cases)))
    )
    assert [
        status
        for _, status in collect_sorted_tuples(validation_df, "file_id", "status")
    ] == [c[2] for c in cases]


def test_null_handling_and_column_mapping_differ_by_source(spark, tables_of):
    row = make_sale(
        id=None, customer_country=None, product_description='long "text",\n' * 50_000
    )
    files = make_exports(
        ("a", make_csv_text([row])),
        ("b", make_csv_text([row], header=SALE_COLUMNS[::-1])),
    )
    data_dir = tables_of(files=files)
    assert collect_dicts(jobs.load_csv_nulls(spark, data_dir)) == [row]
    expected_b = row | {"id": 0, "customer_country": ""}
    assert collect_dicts(jobs.load_csv_blanks(spark, data_dir)) == [expected_b]


def test_load_is_idempotent_and_reports_rejected_files(
    spark, warehouse, tables_of, caplog
):
    valid_csv = make_csv_text([make_sale(id=sale_id) for sale_id in (5, 1, 9, 3)])
    contents = [
        (source, content)
        for source in "ab"
        for content in (valid_csv, valid_csv + "bad\n", None)
    ]
    files = read_export_files(spark, tables_of(files=make_exports(*contents)))
    for _ in range(2):
        staging.load_exports(warehouse, files)

    assert warehouse.read(STAGING["a"]).count() == 4
    assert [row["id"] for row in read_in_file_order(warehouse.read(STAGING["b"]))] == [
        1,
        3,
        5,
        9,
    ]
    rejected_df = warehouse.read(staging.REJECTED_FILES["b"])
    assert collect_sorted_tuples(rejected_df, "file_name", "status") == [
        ("5.csv", "bad_record"),
        ("6.csv", "missing"),
    ]
    assert "1 export file(s) not loaded as missing, such as '3.csv'" in caplog.text


def test_strict_load_raises_on_rejected_file_and_leaves_staging_unchanged(
    spark, warehouse, tables_of
):
    def load_strict(*contents) -> None:
        files = read_export_files(spark, tables_of(files=make_exports(*contents)))
        staging.load_exports(warehouse, files, strict=True)

    valid_csv = make_csv_text([make_sale()])
    load_strict(("a", valid_csv), ("a", None), ("b", valid_csv), ("b", HEADER))
    for invalid_export in [
        ("a", valid_csv + "bad\n"),
        ("b", None),
        ("b", valid_csv.replace("sale_date", "x")),
    ]:
        with pytest.raises(staging.RejectedFileError):
            load_strict(invalid_export)
    assert staging.staged_rows(warehouse).count() == 2


def test_discovers_exports_on_disk_and_flags_missing_paths(spark, tmp_path):
    for name in ("sales (1).csv", "sales (2).csv", "other.csv"):
        (tmp_path / name).write_text(
            make_csv_text([make_sale(customer_pet_name="Ёж")]), "utf-8"
        )
    paths_by_source = {
        "a": [f"{tmp_path}/sales*.csv"],
        "b": [f"{tmp_path}/other.csv", f"{tmp_path}/no"],
    }
    validation_df = validate_exports(read_exports(spark, paths_by_source))
    expected_statuses = [("a", "ok"), ("a", "ok"), ("b", "missing"), ("b", "ok")]
    assert collect_sorted_tuples(validation_df, "source", "status") == expected_statuses
