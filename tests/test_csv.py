"""Tests for reading, validating and writing CSV. The malformed lines are synthetic."""

import itertools
import math
import re
from pathlib import Path

import pytest

from tabfit.plans.quarantine import load_exports
from tests.support import assert_rows


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def parse_expected_fields(line: str) -> tuple:
    matches = re.findall(r',(?:"((?:[^"]|"")*)"?|([^,]*))', f",{line}")
    fields = [
        quoted.replace('""', '"') + unquoted or None for quoted, unquoted in matches
    ]
    return (*fields, None, None)[:3]


def test_records_are_loaded_or_quarantined_and_rerun_overwrites_both_tables(
    table, tmp_path
):
    def load_lines(*raw_lines: str):
        rows = [
            (line_id, "pets", 1, line)
            for line_id, line in enumerate(["id,name", *raw_lines])
        ]
        schema = "line_id bigint, dataset string, file_id bigint, raw_line string"
        return load_exports(
            table(schema, rows), {"pets": "id int, name string"}, str(tmp_path)
        )

    load_lines("9,old", "old")
    tables = load_lines('"1","a,b"', ",", "", 'x,"open,', "x,a,b", "1.5,a")
    assert_rows(tables["pets"].read(), [(1, "a,b"), (None, None)])
    assert_rows(
        tables["quarantine"].read().select("line_id", "reason", "raw_line"),
        [
            (4, "open_quote", 'x,"open,'),
            (5, "field_count", "x,a,b"),
            (6, "bad_number", "1.5,a"),
        ],
    )
