"""Tests for column expressions. Passenger names are fictional."""

import hashlib
import math

from pyspark.sql import functions as F

from tabfit.functions import passengers
from tabfit.functions.columns import column, literal_array
from tabfit.functions.hashing import key_hash
from tabfit.functions.text import recode, remove_spaces, token
from tests.support import assert_rows, get_physical_plan


def test_parses_name_into_surname_title_and_title_group(table):
    expected = [
        ("Van Dyke, Mr. Jan", "VanDyke", "Mr", "Mr"),
        ("Ash, the Countess. of (Ida Vale)", "Ash", "theCountess", "Lady"),
        ("Roe, Dr. Ann", "Roe", "Dr", "Mr"),
        ("Fox, Miss", "Fox", "Miss", "Miss"),
        ("Poe, Prof. Al", "Poe", "Prof", None),
        ("Poe, mr. Al", "Poe", "mr", None),
        ("Poe,\tMr. Al", "Poe", "\tMr", None),
        ("Lee, Jr., Mr. Bo", "Lee", "Jr", None),
        ("Solo", "Solo", None, None),
        (",", "", "", None),
        ("", "", None, None),
        (None, None, None, None),
    ]
    name = F.col("name")
    title = passengers.raw_title(name)
    names_df = table("name string", [row[:1] for row in expected])
    parsed_df = names_df.select(
        name, passengers.surname(name), title, passengers.title_group(title)
    )
    assert_rows(parsed_df, expected)


def test_family_features_at_boundary_values(table):
    expected = [
        ("female", 18.0, 0, 1, "False", 2, "No_Family"),
        ("female", 18.5, 1, 1, "True", 3, "Family"),
        ("Female", 40.0, 0, 2, "False", 3, "Family"),
        ("female", 40.0, 2, 0, "False", 3, "Family"),
        ("female", None, 0, 1, "False", 2, "No_Family"),
        ("female", math.nan, 0, 1, "False", 2, "No_Family"),
        ("female", 30.0, None, 1, "True", None, "No_Family"),
        (None, 30.0, 2**31 - 1, 1, "False", None, "No_Family"),
    ]
    df = table(
        "sex string, age double, sibsp int, parch int", [row[:4] for row in expected]
    )
    family_size = passengers.family_size(df.sibsp, df.parch)
    is_mother = passengers.is_mother(df.sex, df.age, df.parch)
    assert_rows(
        df.select("*", is_mother, family_size, passengers.family_bucket(family_size)),
        expected,
    )


def test_remove_spaces_preserves_other_whitespace(table):
    df = table("text string", [(" a b\tc\xa0d\n",), (None,)])
    assert_rows(df.select(remove_spaces(df.text)), [("ab\tc\xa0d\n",), (None,)])


def test_token_is_trimmed_and_null_when_out_of_range(table):
    df = table("text string", [("a ; b |c",)])
    tokens = [token(df.text, "[;|]", position) for position in range(4)]
    assert_rows(df.select(tokens), [("a", "b", "c", None)])


def test_recode_falls_back_to_default(table):
    df = table("text string", [("a",), ("A",), (None,)])
    recoded_df = df.select(
        "text", recode(df.text, {"a": "x"}, "other"), recode(df.text, {})
    )
    assert_rows(
        recoded_df, [("a", "x", None), ("A", "other", None), (None, "other", None)]
    )


def test_key_hash_is_reproducible_outside_spark(table):
    keys = [0, -1, 2**62, None]
    hash_inputs = [f"7:{'' if key is None else key}" for key in keys]
    expected = [
        int(hashlib.md5(text.encode()).hexdigest()[:8], 16) for text in hash_inputs
    ]
    hashed_df = table("id bigint", [(key,) for key in keys]).select(
        "id", key_hash(F.col("id"), 7)
    )
    assert_rows(hashed_df, zip(keys, expected, strict=True))


def test_column_escapes_special_characters(spark):
    name = "a.b `c` d"
    assert_rows(spark.range(1).toDF(name).select(column(name)), [(0,)])


def test_literal_array_preserves_values_and_is_constant_folded(spark):
    values = ["", '"', "\\", "\x00", "\U0001f600", "${x}"]
    literal_df = spark.range(1).select(literal_array(values, "string").alias("values"))
    assert_rows(literal_df, [(values,)])
    assert "json" not in get_physical_plan(literal_df).lower()
