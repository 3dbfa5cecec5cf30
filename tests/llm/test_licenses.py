"""Tests for license detection and directory-level license inheritance, using synthetic files."""

import random
import textwrap

import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.support.comparing import collect_dicts, collect_sorted_tuples
from tests.support.rows import make_df
from tillhouse.llm.license_notices import (
    ALL_RIGHTS_RESERVED,
    NOTICE_TEXTS,
    build_default_templates,
)
from tillhouse.llm.licenses import TemplateMatcher, scan_licenses

FILES_SCHEMA = "path string, text string"
FILLER_TEXT = " ".join(corpus.words(random.Random(9), 20_000))
ENGLISH_TEXT = (
    "The tool reads the files of a folder and writes a copy of each to the archive. "
    * 20
)


def make_text_with_header(*paragraphs: str) -> str:
    wrapped = "\n\n".join(textwrap.fill(paragraph, 60) for paragraph in paragraphs)
    return textwrap.indent(wrapped, "# ", lambda line: True) + f"\n\n{FILLER_TEXT}"


def detect_stated_licenses(*texts: str) -> list[list[str]]:
    matches = TemplateMatcher(build_default_templates(), 0.8).match(pa.array(texts))
    return matches["all_stated"].to_pylist()


def test_every_template_matches_its_own_license():
    names, texts = zip(*build_default_templates())
    assert all(
        name in detected
        for name, detected in zip(names, detect_stated_licenses(*texts))
    )


@pytest.mark.parametrize(
    "text, licences",
    [
        (f"{FILLER_TEXT}\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        (f"{FILLER_TEXT}. Distributed under the MIT license. {FILLER_TEXT}", ["MIT"]),
        ("// SPDX-License-Identifier: LGPL-2.1\nint main;", ["LGPL-2.1"]),
        (
            make_text_with_header(
                "Copyright 2031 Ada Example", NOTICE_TEXTS["GPL-2.0"][0]
            ),
            ["GPL-2.0"],
        ),
        (
            make_text_with_header(
                "(c) Ada. All rights reserved.", *NOTICE_TEXTS["ISC"]
            ),
            ["ISC", ALL_RIGHTS_RESERVED],
        ),
        (
            "Mit der Zeit.\nThe general public.\nUnder the.\nMit.\nVersion 2.0\nThe license.",
            [],
        ),
        ("He got his driving license under the old rules.", []),
    ],
    ids=["footer", "sentence", "tag", "wrapped", "reserved", "fragments", "prose"],
)
def test_detects_notices_at_any_position_without_false_positives(text, licences):
    assert detect_stated_licenses(text) == [licences]


@pytest.mark.parametrize("newline", ["\n", "\r\n"], ids=["lf", "crlf"])
@pytest.mark.parametrize(
    "prose", [FILLER_TEXT[:5000], ENGLISH_TEXT], ids=["no stops", "english"]
)
@pytest.mark.parametrize("licence", NOTICE_TEXTS)
def test_detects_wrapped_notice_without_surrounding_blank_lines(
    licence, prose, newline
):
    notice = textwrap.indent(textwrap.fill(NOTICE_TEXTS[licence][0], 60), "# ")
    body = textwrap.fill(prose, 60)
    texts = (f"{notice}\n{body}", f"{body}\n{notice}", f"{body}\n{notice}\n{body}")
    detected = detect_stated_licenses(*(text.replace("\n", newline) for text in texts))
    assert [names[:1] for names in detected] == [[licence]] * 3


def test_detects_wrapped_notice_starting_and_ending_mid_line():
    text = textwrap.fill(
        f"{FILLER_TEXT[:500]}. {NOTICE_TEXTS['ISC'][0]} {FILLER_TEXT[:500]}", 200
    )
    matches = TemplateMatcher(build_default_templates(), 0.8).match(pa.array([text]))
    assert (matches["stated"][0].as_py(), matches["similarity"][0].as_py()) == (
        "ISC",
        1,
    )


def test_files_inherit_from_nearest_license_file(shuffling_spark):
    mit = "Released under the MIT License."
    apache = "Apache License, Version 2.0"
    files = {
        "app/LICENSE": (mit, "MIT", None),
        "app/main.c": (FILLER_TEXT, "MIT", "app/LICENSE"),
        "app/own.c": (apache, "Apache-2.0", None),
        "/app//./deep/er/x.c": (None, "MIT", "app/LICENSE"),
        "app/deep/LICENSE.txt": ("Ask us.", "MIT", "app/LICENSE"),
        "app/lib/copying": (apache, "Apache-2.0", None),
        "app/lib/sub/y.c": ("", "Apache-2.0", "app/lib/copying"),
        "app2/z.c": ("", None, None),
        "top.c": (mit, "MIT", None),
        "": ("", None, None),
        None: ("", None, None),
    }
    rows = [(path, text) for path, (text, *_) in files.items()] * 2
    files_df = corpus.with_conflicting_columns(
        make_df(shuffling_spark, rows, FILES_SCHEMA)
    )
    actual = collect_dicts(scan_licenses(files_df))
    assert len(actual) == len(rows) and corpus.preserves_conflicting_columns(actual)
    for row in actual:
        assert (row["license"], row["inherited_from"]) == files[row["path"]][1:]


def test_root_license_from_custom_template_applies_to_all_paths(spark):
    rows = [("LICENSE", "Ours alone."), ("a/b/c", "x"), ("d", "x"), (None, "x")]
    result_df = scan_licenses(
        make_df(spark, rows, FILES_SCHEMA), [("House", "ours alone")]
    )
    assert [
        name for _, name in collect_sorted_tuples(result_df, "path", "license")
    ] == ["House"] * 3 + [None]
    assert scan_licenses(make_df(spark, [], FILES_SCHEMA)).isEmpty()
