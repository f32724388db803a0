"""Small edge-case test tables. All names, tickets and malformed lines are synthetic."""

import math
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabfit.queries.common import SURVEY_ANSWER_TYPES
from tabfit.sources.tables import (
    MESSAGE_SCHEMA,
    REPORT_SCHEMA,
    TEST_SCHEMA,
    TRAIN_SCHEMA,
)

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)

# U+FF5A sorts before U+1F600 by code point, but after it in UTF-16.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "N/A",
    "\u00e9",
    "e\u0301",
    "\uff5a",
    "\U0001f600",
    "x,y",
]
PASSENGER_NAMES = [
    None,
    "",
    ",",
    "Solo",
    "van der Tolum, Mr. Ovek",
    "Tolum, Jr., Mr. Ovek",
    "Ash, the Countess. of (Ida Vale)",
    "Fox, Miss",
    "Fox,\tMrs. Tab",
    "Fox,\u00a0Mrs. Nobreak",
    "Poe, MR. Al",
    ' Roe , Dr . "Ann" \\ ',
    "Line\nBreak, Master. Carriage\r\nReturn\r",
    "Long, Rev. " + 'note, "quoted" ' * 400,
]
TRAIN_LINES = [
    '1,1,1,"Ash, Mrs. Ida",female,30,1,0,007,71.25,C85,H',
    '"2","0","3","Roe, Mr. ""Bo""","male","22.5","0","0","A/5","7",""," B"',
    "3,0,3,Unquoted, Mr. Shift,male,40,0,0,W/3 22,10,,V",
    '4,?,2,"Fox, Miss. Eve",female,28 yrs,1.5,0,17,"9,50",,H',
    '5,1,2,"Cut, Mr. inside ""quo',
    '6,1,2,"Cut, Mr. at a quote""',
    '7,1,2,"',
    "8,0",
    ",,,,,,,,,,,",
    "#9,0,3,Hash,male,1,0,0,1,1,,H",
    '5000000000,0,3,"Big, Mr. Id \\",male,.5,0,3000000000,1,-2.,,H',
    "10,0,3,Loose,male,1e3,+1, 2,1,5d,,H",
    "11,0,3,Words,male,NaN,0,0,1,Infinity,,H,surplus",
    '12,1,1,"Long, Dr. ' + 'note, ""quoted"" ' * 2000 + '",female,1,0,0,1,1,,H',
    '13,0,1,O"Mid Quote,male,1,0,0,1,1,,H',
    "",
    "  ",
]
SURVEY_SCHEMA = (
    "response_id bigint, passenger_id bigint, submitted_at timestamp, travel_date date, "
    "would_return string, "
    + ", ".join(
        f"{n} {t.replace('varchar', 'string')}" for n, t in SURVEY_ANSWER_TYPES.items()
    )
)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_classification_df(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate rows whose nullable ``answer`` label (mostly ``'yes'``) depends on size and colour."""

    def uniform_expr(salt: int) -> str:
        return f"(pmod(xxhash64(id, {salt}), 1000000) / 1e6)"

    return spark.range(num_rows).selectExpr(
        "id",
        f"get(array('red', 'green', '', NULL), int(4 * {uniform_expr(1)})) AS colour",
        f"{uniform_expr(2)} AS size",
        f"{uniform_expr(3)} < 0.5 AS flag",
        "3 AS constant",
        "double(NULL) AS empty",
        f"""CASE WHEN id % 10 = 0 THEN NULL
                 WHEN size + if(colour = 'red', 0.3, 0) + 0.3 * {uniform_expr(4)} > 0.55 THEN 'yes'
                 ELSE 'no' END AS answer""",
    )


def write_tables(output_dir: Path, rows: int) -> str:
    """Write each table as a directory of three Parquet files and return the root path."""
    rng = random.Random(7)
    ids = range(-5, rows - 5)
    later_passengers = make_arrow_table(
        TRAIN_SCHEMA, [_make_labelled_passenger(rng, 3 * i) for i in ids]
    )
    tables = {
        "passengers_train": make_arrow_table(
            TRAIN_SCHEMA,
            _add_skewed_duplicates(
                rng, [_make_labelled_passenger(rng, i) for i in ids]
            ),
        ),
        "passengers_test": make_arrow_table(
            TEST_SCHEMA, [(i**5, *_make_passenger_attributes(rng)) for i in ids]
        ),
        "passengers_later": later_passengers.select(
            sorted(later_passengers.column_names)
        ),
        "manifest_lines": make_arrow_table(
            "line_id bigint, dataset string, file_id bigint, raw_line string",
            _make_csv_lines(rng, rows),
        ),
        "boarding_feed": make_arrow_table(
            MESSAGE_SCHEMA,
            _add_skewed_duplicates(rng, [_make_message(rng, i) for i in ids]),
        ),
        "outcome_reports": make_arrow_table(
            REPORT_SCHEMA,
            _add_skewed_duplicates(rng, [_make_report(rng, i) for i in ids]),
        ),
        "voyage_surveys": make_arrow_table(
            SURVEY_SCHEMA, [_make_survey_response(rng, i) for i in range(rows)]
        ),
        "occupation_groups": make_arrow_table(
            "occupation string, sector string",
            [("a", "trade"), ("", "blank"), ("\u00e9", None), ("unused", "none")][
                :rows
            ],
        ),
    }
    for name, table in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        rows_per_file = math.ceil(len(table) / 3)
        for part in range(3):
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(table.slice(part * rows_per_file, rows_per_file), path)
    return str(output_dir)


def _add_skewed_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate every ninth row and add skew by repeating one row to fill about a third of the table."""
    rows = rows + rows[::9] + rows[:1] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _make_passenger_attributes(rng: random.Random) -> tuple:
    choice = rng.choice
    return (
        choice([None, 1, 1, 2, 2, 3, 3]),
        choice(PASSENGER_NAMES),
        choice([None, "", "Female", "male ", *["female"] * 6, *["male"] * 6]),
        choice(
            [None, math.nan, -1.0, 18.0, 18.5, rng.uniform(0, 80), rng.uniform(0, 80)]
        ),
        choice([None, 0, 0, 1, 8]),
        choice([None, 0, 0, 1, 2]),
        choice([None, "", "007", "BLOCK", "BLOCK", str(rng.randrange(10**6))]),
        choice([None, math.nan, 0.0, -0.0, 1e-7, 2.5e9, 7.25, rng.uniform(-20, 500)]),
        choice([*EDGE_CASE_STRINGS, None, None, None]),
        choice([*EDGE_CASE_STRINGS, *[None] * 30]),
    )


def _make_labelled_passenger(rng: random.Random, passenger_id: int) -> tuple:
    attributes = _make_passenger_attributes(rng)
    positive_prob = (
        0.05 + 0.45 * (attributes[0] == 1) + 0.45 * (attributes[2] == "female")
    )
    return (
        passenger_id,
        None if passenger_id % 20 == 3 else int(rng.random() < positive_prob),
        *attributes,
    )


def _make_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(hours=rng.randrange(72))


def _make_message(rng: random.Random, message_id: int) -> tuple:
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    sent_at = rng.choice(
        [None, pre_epoch, START_TIME, _make_timestamp(rng), _make_timestamp(rng)]
    )
    passenger_id = rng.choice([None, 0, 0, rng.randrange(200) ** 5, rng.randrange(50)])
    port = rng.choice([None, "a", "Z", "z", f"port {rng.randrange(20)}"])
    return (
        message_id,
        sent_at,
        _make_timestamp(rng),
        passenger_id,
        *_make_passenger_attributes(rng)[:-1],
        port,
    )


def _make_report(rng: random.Random, report_id: int) -> tuple:
    passenger_id = rng.choice([-5, 10**12, rng.randrange(150), rng.randrange(150)])
    reported_at = rng.choice([None, START_TIME, _make_timestamp(rng)])
    return (
        report_id,
        passenger_id,
        rng.choice([None, 0, 1]),
        reported_at,
        _make_timestamp(rng),
    )


def _make_survey_response(rng: random.Random, response_id: int) -> tuple:
    values_by_type = {
        "varchar": EDGE_CASE_STRINGS,
        "int": [-7, -2, 3, -(2**31), None],
        "bigint": [2**62, 2**63 - 1, 5, None],
        "double": [1.5, -40.25, math.nan, None],
        "decimal(10,2)": [
            Decimal("-0.01"),
            Decimal("-99999999.99"),
            Decimal("3.10"),
            None,
        ],
        "boolean": [True, False, None],
    }
    answers = {
        name: rng.choice(values_by_type[dtype])
        for name, dtype in SURVEY_ANSWER_TYPES.items()
    }
    answers |= {
        "deck": None,
        "refund_amount": None,
        "distance_km": math.nan,
        "sitting": ["\U0001f600", "\uff5a"][response_id % 2],
        "insured": [True, False, None][response_id % 3],
        "form_version": None if response_id % 20 == 0 else 3,
        "nights": None if response_id % 25 == 0 else -(response_id % 6),
    }
    label = rng.choice(["yes", "yes", "no", None])
    travel_date = rng.choice([None, date(2024, 1, 1)])
    return response_id, None, START_TIME, travel_date, label, *answers.values()


def _make_csv_lines(rng: random.Random, rows: int) -> list[tuple]:
    """Generate interleaved CSV lines, including a header-only file and one with a repeated header."""
    headers = {
        "train": ",".join(StructType.fromDDL(TRAIN_SCHEMA).names),
        "test": ",".join(StructType.fromDDL(TEST_SCHEMA).names),
    }
    if not rows:
        return []
    lines = [
        ("train", 10, headers["train"].upper()),
        ("train", -3, headers["train"]),
        ("train", 2, headers["train"]),
        ("test", 2, headers["test"]),
        ("train", -3, headers["train"]),
    ]
    for _ in range(rows // 3):
        line = rng.choice(TRAIN_LINES)
        fields = line.split(",", 2)
        lines.append(("train", rng.choice([10, -3]), line))
        lines.append(("test", 2, ",".join(fields[:1] + fields[2:])))
    return [(5000 * i - 10**6, *line) for i, line in enumerate(lines)]
