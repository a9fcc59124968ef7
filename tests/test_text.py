import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placelink.functions.text import (
    LEGAL_FORMS,
    WHITE_SPACE,
    clean_name,
    decimal_text,
    full_address,
    is_whole_number,
    join_present,
    lenient_double,
    lenient_long,
    strict_long,
    trim_text,
    url_quote,
)

CLEAN_CASES = [
    ("Crêperie Élysée SARL", "creperieelysee"),
    ("S.A.R.L. Dupont", "dupont"),
    ("SASU Léon", "uleon"),
    ("Kansas Grill", "kangrill"),
    ("L'Œuf à la Coque", "lufalacoque"),
    ("Straße 12", "strae12"),
    ("Phở Việt", "phoviet"),
    ("sasarls", "arls"),
    ("寿司", ""),
    ("SAS", ""),
    (None, None),
]


def model_clean(s):
    """Plain-Python statement of the cleaning rule."""
    if s is None:
        return None
    kept = "".join(ch for ch in unicodedata.normalize("NFD", s) if ch.isascii() and ch.isalnum())
    out, i, low = [], 0, kept.lower()
    while i < len(low):
        for form in LEGAL_FORMS:
            if low.startswith(form, i):
                i += len(form)
                break
        else:
            out.append(low[i])
            i += 1
    return "".join(out)


def test_clean_name_golden(spark):
    df = spark.createDataFrame([(a,) for a, _ in CLEAN_CASES], "s string")
    got = [r[0] for r in df.select(clean_name("s")).collect()]
    assert got == [b for _, b in CLEAN_CASES]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=20))
def test_clean_name_matches_unicode_model(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "s string")
    got = [r[0] for r in df.select(clean_name("s")).collect()]
    assert got == [model_clean(n) for n in names]


def test_trim_unicode_white_space(spark):
    # Made-up padded names for the test.
    rows = [("\t  Chez Léon　\n",), ("",), ("  ",), (None,), ("a   b",), ("​x",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(trim_text("s")).collect()]
    assert got == ["Chez Léon", "", "", None, "a   b", "​x"]
    assert all(ch.isspace() for ch in WHITE_SPACE)


def test_full_address_and_join_present(spark):
    df = spark.createDataFrame([("1 rue A", "75001", "PARIS"), ("1 rue A", None, "PARIS")], "a string, z string, t string")
    got = df.select(full_address("a", "z", "t"), join_present("a", "z", "t")).collect()
    assert [tuple(r) for r in got] == [("1 rue A - 75001 PARIS", "1 rue A 75001 PARIS"), (None, "1 rue A PARIS")]


def test_lenient_and_strict_casts(spark):
    df = spark.createDataFrame([("3S",), ("*",), ("2,5",), ("",), ("6",), ("-1.5e1",), (".5",), (None,)], "s string")
    got = [r[0] for r in df.select(lenient_double("s")).collect()]
    assert got == [None, None, None, None, 6.0, -15.0, 0.5, None]
    ids = spark.createDataFrame([("12",), ("node/12",), ("99999999999999999999",), ("-3",)], "s string")
    assert [r[0] for r in ids.select(lenient_long("s")).collect()] == [12, None, None, -3]
    ok = spark.createDataFrame([("3",), (None,)], "s string").select(strict_long("s"))
    assert [r[0] for r in ok.collect()] == [3, None]
    with pytest.raises(Exception, match="not a whole number"):
        spark.createDataFrame([("4.5",)], "s string").select(strict_long("s")).collect()


def test_url_quote(spark):
    # Made-up place names for the test.
    rows = [("Café de la Gare",), ("a/b~c*d+e",), ("L'Œuf",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(url_quote("s")).collect()]
    assert got == ["Caf%C3%A9%20de%20la%20Gare", "a/b~c%2Ad%2Be", "L%27%C5%92uf"]


def test_decimal_text_is_shortest_round_trip(spark):
    values = [48.8566, 2.35, -0.5, 3.0, 0.0005, 1e-4, 123.456789012, -2.7144676]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [tuple(r) for r in df.select(decimal_text("x"), decimal_text("x", 1)).collect()]
    for v, (plain, one) in zip(values, got):
        assert float(plain) == v and "e" not in plain.lower()
        assert float(one) == v and "." in one
    assert got[3] == ("3", "3.0") and got[4] == ("0.0005", "0.0005") and got[0][0] == "48.8566"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_text_has_no_exponent(spark, ansi):
    values = [0.00012345678901234567, -0.00001, 12345678.5, 48.85, 3.0, 0.0]
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = spark.createDataFrame([(v,) for v in values], "x double").select(decimal_text("x").alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert [float(r["t"]) for r in rows] == values
    assert not any("E" in r["t"] for r in rows)


def test_numbers_end_where_the_text_ends(spark):
    row = spark.createDataFrame([("4\n", "12\n")], "a string, b string").select(
        lenient_double("a").alias("a"), is_whole_number("b").alias("b")).first()
    assert row["a"] is None and row["b"] is False
