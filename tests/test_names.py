"""Name cleaning: hand cases, laws, and agreement with the plain-Python rule."""

from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from hoopla.functions.names import clean_name, clean_name_python, normalize_names

CASES = [
    ("Žarko Perić", "ZARKO PERIC"),
    ("Đorđe Łøken", "DORDE LOKEN"),
    ("Jan Weiß", "JAN WEISS"),
    ("D’Arcy Lee-Moss Jr.", "D'ARCY LEE-MOSS JR."),
    ("Ærøskøbing Þór", "AEROSKOBING THOR"),
    ("“Ace” Ğülşen", '"ACE" GULSEN'),
    ("Ругре Nahoje", "РУГРЕ NAHOJE"),
    ("Gregai Χοροχο", "GREGAI ΧΟΡΟΧΟ"),
    ("a b ", "A B "),
    ("ﬁle ½ Ⅻ", "FILE 1⁄2 XII"),
    ("ı", "I"),
    (None, "NONE"),
]


def test_hand_cases(spark):
    df = spark.createDataFrame([(raw,) for raw, _ in CASES], "player_name string")
    got = [r["name"] for r in normalize_names(df).collect()]
    assert got == [want for _, want in CASES]


def test_frame_without_name_column_is_unchanged(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert normalize_names(df) is df


def test_null_can_stay_null(spark):
    df = spark.createDataFrame([(None,)], "player_name string")
    assert df.select(clean_name("player_name", null_as=None).alias("n")).first()["n"] is None


_letters = st.text(alphabet=st.characters(min_codepoint=0x20, max_codepoint=0x2FF, exclude_categories=("Cs",)),
                   max_size=30)


@settings(max_examples=30, deadline=None)
@given(st.lists(_letters, min_size=1, max_size=20))
def test_spark_matches_python_rule_and_is_idempotent(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "player_name string")
    once = normalize_names(df)
    twice = normalize_names(once.select(once["name"].alias("player_name")))
    got = [r["name"] for r in once.collect()]
    assert got == [clean_name_python(n) for n in names]
    assert [r["name"] for r in twice.collect()] == got


def test_accents_and_case_of_latin_letters_do_not_matter():
    assert clean_name_python("José Müller") == clean_name_python("JOSE MULLER") == "JOSE MULLER"


def test_every_code_point_follows_the_python_rule(spark):
    private = range(0xE000, 0xE100)  # used as stand-ins while cleaning
    points = [p for p in range(1, 0x110000) if not 0xD800 <= p < 0xE000 and p not in private]
    points = [p for p in points if unicodedata.category(chr(p)) != "Cn" or p % 500 == 0]
    rows = spark.createDataFrame([(f"x{chr(p)}y",) for p in points], "raw string").repartition(8)
    wrong = [r["raw"] for r in rows.select("raw", clean_name("raw").alias("name")).collect()
             if r["name"] != clean_name_python(r["raw"])]
    assert wrong == []
