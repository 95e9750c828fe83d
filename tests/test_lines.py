"""Parsing of raw posting lines on hand-built odd lines."""

from __future__ import annotations

import pytest

from threadcluster.plans.lines import load_postings_from_text
from threadcluster.sources import lines as line_parser

# Made-up dump lines for the test, each with the outcome it must get.
LINES = [
    ("1,27233496,,,0,C#", "valid"),
    ("2,23698767,,9002525,2,", "valid"),              # answer with a trailing comma
    ("2,23698768,,9002525,-4", "valid"),              # and without
    ("1,5,7,,12,Java\r", "valid"),                    # carriage return stays in the tag
    ("1,6,,,3,\"Python\",extra,fields", "valid"),     # quoted tag, extra fields ignored
    ("3,9,,,1", "valid"),                             # other record kind, still valid here
    ("+1,10,,,-0,Ruby", "valid"),                     # signs are allowed
    ("﻿postingType,id,acceptedAnswer,parentId,score,tag", "bad_integer"),
    ("", "too_few_fields"),
    (",,,,,", "too_few_fields"),
    ("1,2,3", "too_few_fields"),
    ("1, 2,,,0,Java", "bad_integer"),                 # padded integer
    ("1,2,,,1.5,Java", "bad_integer"),                # decimal score
    ("1,2,,x,0,Java", "bad_integer"),                 # letters in parent field
    ("1,99999999999999999999,,,0,Java", "bad_integer"),  # id beyond 64 bits
    ("1,2,,,2147483648,Java", "bad_integer"),         # score beyond 32 bits
    ("99999999999,2,,,0,Java", "bad_integer"),        # type beyond 32 bits
    ("1,٣,,,0,Java", "bad_integer"),                  # non-ASCII digit
]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame([(v,) for v, _ in LINES], "value string")


def test_every_line_gets_its_outcome(spark, raw):
    parsed = {r["line"]: r["reason"] or "valid" for r in line_parser.parse_lines(raw).collect()}
    assert parsed == dict(LINES)


def test_valid_fields_are_typed_as_written(spark, raw):
    rows = {r["id"]: r for r in line_parser.load_postings_from_lines(raw).collect()}
    assert rows[23698767]["parent_id"] == 9002525 and rows[23698767]["tags"] is None
    assert rows[5]["accepted_answer"] == 7 and rows[5]["tags"] == "Java\r"
    assert rows[6]["tags"] == '"Python"'
    assert rows[10]["posting_type"] == 1 and rows[10]["score"] == 0
    assert rows[27233496]["accepted_answer"] is None


def test_outputs_partition_the_input(spark, raw):
    valid = line_parser.load_postings_from_lines(raw).count()
    rejected = line_parser.parse_rejects(raw).count()
    assert valid + rejected == len(LINES)
    summary = {r["outcome"]: r["n_lines"] for r in line_parser.parse_error_summary(raw).collect()}
    assert summary == {"valid": 7, "bad_integer": 8, "too_few_fields": 3}


def test_repeated_lines_stay_repeated(spark):
    raw = spark.createDataFrame([("1,1,,,0,Java",)] * 3, "value string")
    assert line_parser.load_postings_from_lines(raw).count() == 3


def test_strict_mode_fails_on_first_reject(spark, raw):
    with pytest.raises(Exception):
        line_parser.load_postings_from_lines(raw, on_invalid="error").collect()


def test_single_pass_ingest_round_trips(spark, raw, tmp_path):
    from tests.rows import spark_rows

    postings, rejects = line_parser.ingest_lines(raw, str(tmp_path / "parsed"))
    assert spark_rows(postings) == spark_rows(line_parser.load_postings_from_lines(raw))
    assert spark_rows(rejects) == spark_rows(line_parser.parse_rejects(raw))
    with pytest.raises(ValueError):
        line_parser.ingest_lines(raw, str(tmp_path / "strict"), on_invalid="error")


def test_single_pass_ingest_of_clean_lines_has_empty_quarantine(spark, tmp_path):
    raw = spark.createDataFrame([("1,1,,,0,Java",), ("2,2,,1,3",)], "value string")
    postings, rejects = line_parser.ingest_lines(raw, str(tmp_path / "parsed"), on_invalid="error")
    assert postings.count() == 2 and rejects.count() == 0


def test_text_dump_loads_like_its_lines(spark, tmp_path):
    """Made-up lines with all three kinds of line end."""
    (tmp_path / "dump.txt").write_bytes(b"1,1,,,5,Java\n2,2,,1,3\r\nbad\r2,3,,1,4,\n\n2,2,,1,3\n")
    got = load_postings_from_text(spark, str(tmp_path / "dump.txt"))
    assert sorted((r["id"], r["score"], r["tags"]) for r in got.collect()) == [
        (1, 5, "Java"), (2, 3, None), (2, 3, None), (3, 4, None)]
