"""Read, validate and parse CSV exports, accepting or rejecting each file as a whole.

CSV dialect: fields are comma-delimited, and a record ends at LF, CRLF or EOF. A leading byte order
mark and empty lines are skipped. A field that starts with a quote extends to its closing quote, or
to EOF, and may contain commas, line breaks and doubled quotes. All other quotes and all backslashes
are literal. The first record is the header.

Spark's CSV reader validates rows individually and cannot map columns by each file's own header, so
each file is read as a single row. Built-in expressions split, validate and explode it within one
task, so file-level validation needs no shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.literals import literal_array
from tillhouse.functions.rows import evaluate_once
from tillhouse.schema import (
    EXPORT_FILE_SCHEMA,
    SALE_COLUMNS,
    SOURCE_A,
    SOURCE_B,
    TEXT_COLUMNS,
)
from tillhouse.storage.files import get_file_sizes, matches_any_file

# File validation statuses, in order of precedence. Only ``OK`` files are loaded.
UNKNOWN_SOURCE = "unknown_source"
MISSING = "missing"
HIDDEN = "hidden"
EMPTY = "empty"
BAD_HEADER = "bad_header"
BAD_RECORD = "bad_record"
OK = "ok"

FILE_COLUMNS = ("file_id", "source", "file_name")
VALIDATION_COLUMNS = ("status", "record_count", "bad_records", "first_bad_record")

# Every repeated group is possessive, so matching takes linear time and constant stack on any input.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'
_RECORD_PATTERN = (
    rf'(?:[^"\r\n]+|(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}"?+|"|\r(?!\n))++'
)
_FIELD_PATTERN = rf'(?>(?:"{_QUOTED_CONTENT_PATTERN})?+[^,]*)'
_COMPLETE_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(TEXT_COLUMNS)}}}+\z"
)
_QUOTED_PREFIX_PATTERN = rf'^"({_QUOTED_CONTENT_PATTERN})"?+'
_ID_PATTERN = r"^[+-]?+[0-9]++\z"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_UNREADABLE_EXPORT_SCHEMA = (
    "path string, modificationTime timestamp, content string, verdict string"
)


def read_exports(
    spark: SparkSession, paths_by_source: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read each source's expected exports, given as files, directories or globs.

    Returns one row per file, including those from ``find_unreadable_exports``. The file ID is a
    hash of the source and path.
    """
    files_df = find_unreadable_exports(spark, paths_by_source)
    for source, patterns in paths_by_source.items():
        if matched := [
            pattern for pattern in patterns if matches_any_file(spark, pattern)
        ]:
            source_df = decode_export_files(_read_binary_files(spark, matched), source)
            files_df = files_df.unionByName(source_df, allowMissingColumns=True)
    return files_df


def find_unreadable_exports(
    spark: SparkSession, paths_by_source: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the exports that Spark's readers silently skip, with their status in ``verdict``.

    A path with no matches is ``MISSING`` and a zero-byte file is ``EMPTY``. A file in a
    subdirectory, or whose name starts with a dot or an underscore, is ``HIDDEN``.
    """
    source_dfs = []
    for source, patterns in paths_by_source.items():
        matched = [pattern for pattern in patterns if matches_any_file(spark, pattern)]
        status_by_path = {
            pattern: MISSING for pattern in patterns if pattern not in matched
        }
        visible_paths = {
            urlparse(uri).path
            for uri in matched and _read_binary_files(spark, matched).inputFiles()
        }
        for pattern in matched:
            for uri, size in get_file_sizes(spark, pattern).items():
                if not size or urlparse(uri).path not in visible_paths:
                    status_by_path[unquote(uri)] = HIDDEN if size else EMPTY
        rows = [
            {"path": path, "verdict": status} for path, status in status_by_path.items()
        ]
        skipped_df = spark.range(1).select(
            F.inline(literal_array(rows, StructType.fromDDL(_UNREADABLE_EXPORT_SCHEMA)))
        )
        source_dfs.append(decode_export_files(skipped_df, source, "verdict"))
    return reduce(DataFrame.union, source_dfs)


def decode_export_files(
    binary_files_df: DataFrame, source: str, *extra_columns: str
) -> DataFrame:
    """Decode batch or streaming ``binaryFile`` rows as UTF-8 exports of the given source."""
    return binary_files_df.select(
        F.xxhash64(F.lit(source), "path"),
        F.lit(source),
        "path",
        "modificationTime",
        F.col("content").cast("string"),
        *extra_columns,
    ).toDF(*EXPORT_FILE_SCHEMA.names, *extra_columns)


def validate_exports(files_df: DataFrame) -> DataFrame:
    """Return each file's validation status, record counts and first invalid record position."""
    return _inspect_files(files_df).select(*FILE_COLUMNS, *VALIDATION_COLUMNS)


def parse_exports(files_df: DataFrame) -> DataFrame:
    """Return one row per data record of each ``OK`` file, and one row per rejected file.

    Every row includes the file and validation columns. Source A maps the sale columns by position
    and converts empty fields to null. Source B maps them by header name, keeps empty fields as ''
    and parses an empty ID as 0.
    """
    metadata_columns = (*FILE_COLUMNS, *VALIDATION_COLUMNS)
    field_indexes = F.transform(
        _column_names(), lambda name: F.array_position("header", name) - 1
    )
    indexed_df = _inspect_files(files_df).withColumn(
        "places", field_indexes.cast("array<int>")
    )
    valid_records = F.when(F.col("status") == OK, F.col("records"))
    records_df = indexed_df.select(
        *metadata_columns, "places", F.explode_outer(valid_records).alias("record")
    )
    fields_df = records_df.select(
        *metadata_columns,
        "places",
        evaluate_once(_split_fields(F.col("record")), "fields"),
    )

    by_position = F.transform("fields", lambda field: F.when(field != "", field))
    by_name = F.transform("places", lambda index: F.get("fields", index))
    values = F.when(F.col("source") == SOURCE_A, by_position).otherwise(by_name)
    return fields_df.select(*metadata_columns, values.alias("texts")).selectExpr(
        *metadata_columns,
        "CAST(if(texts[0] = '', '0', texts[0]) AS BIGINT) AS id",
        *(
            f"get(texts, {index}) AS {name}"
            for index, name in enumerate(TEXT_COLUMNS, 1)
        ),
    )


def _read_binary_files(spark: SparkSession, patterns: list[str]) -> DataFrame:
    return spark.read.format("binaryFile").load(patterns)


def _inspect_files(files_df: DataFrame) -> DataFrame:
    """Split each file into ``header`` fields and data ``records``, and add validation columns."""
    content = F.col("content")
    source = F.col("source")
    without_bom = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    )
    lines = F.regexp_extract_all(
        F.coalesce(without_bom, content, F.lit("")), F.lit(_RECORD_PATTERN), 0
    )
    preset_status_columns = [name for name in files_df.columns if name == "verdict"]
    unreadable_status = F.coalesce(
        *preset_status_columns, F.when(content.isNull(), MISSING)
    ).alias("unread")
    split_df = files_df.select(
        *FILE_COLUMNS, unreadable_status, evaluate_once(lines, "lines")
    )
    split_df = split_df.withColumns(
        {
            "header": _split_fields(F.get("lines", 0)),
            "records": F.slice("lines", 2, F.size("lines")),
            "record_count": F.greatest(F.size("lines") - 1, F.lit(0)).cast("long"),
        }
    )

    is_valid_header = F.sort_array("header") == F.sort_array(_column_names())
    status = (
        F.when(~source.isin(SOURCE_A, SOURCE_B), UNKNOWN_SOURCE)
        .when(F.col("unread").isNotNull(), F.col("unread"))
        .when(F.col("record_count") == 0, EMPTY)
        .when((source == SOURCE_B) & ~is_valid_header, BAD_HEADER)
        .when(F.size("faults") > 0, BAD_RECORD)
        .otherwise(OK)
    )
    validated_df = _with_invalid_record_positions(split_df).withColumn("status", status)
    has_bad_records = F.col("status") == BAD_RECORD
    return validated_df.withColumns(
        {
            "bad_records": F.when(has_bad_records, F.size("faults")).cast("long"),
            "first_bad_record": F.when(has_bad_records, F.get("faults", 0)).cast(
                "long"
            ),
        }
    )


def _with_invalid_record_positions(files_df: DataFrame) -> DataFrame:
    """Add ``faults``: the 1-based positions of records with a wrong field count or invalid ID."""
    header_id_index = F.when(
        F.col("source") == SOURCE_B, F.array_position("header", "id") - 1
    )
    id_index = F.greatest(header_id_index, F.lit(0))
    id_field_pattern = F.format_string(
        rf"\A(?:{_FIELD_PATTERN},){{%d}}+({_FIELD_PATTERN})", id_index
    )

    def extract_raw_id(record: Column) -> Column:
        raw_id = F.call_function("regexp_extract", record, F.col("id_finder"), F.lit(1))
        return F.when(record.rlike(_COMPLETE_RECORD_PATTERN), raw_id)

    ids = F.transform(F.transform("records", extract_raw_id), _unquote_field)
    invalid_positions = F.transform(
        ids, lambda text, index: F.when(_is_valid_id(text), None).otherwise(index + 1)
    )
    files_df = files_df.select("*", evaluate_once(id_field_pattern, "id_finder"))
    return files_df.select(
        "*", evaluate_once(F.array_compact(invalid_positions), "faults")
    )


def _split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, using a plain split if it contains no quotes."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    unquoted_fields = F.transform(raw_fields, _unquote_field)
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, _QUOTED_PREFIX_PATTERN, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _is_valid_id(text: Column) -> Column:
    return (text == "") | (
        text.rlike(_ID_PATTERN) & text.try_cast("bigint").isNotNull()
    )


def _column_names() -> Column:
    return F.split(F.lit(",".join(SALE_COLUMNS)), ",")
