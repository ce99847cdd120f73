"""Text cleaning: NFKD, then only ASCII letters, digits and ASCII whitespace survive."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sellthrough.functions.text import clean, clean_text_columns, clean_value

KNOWN_TEXT = st.text(alphabet=st.characters(exclude_categories=("Cn", "Cs")))

VECTORS = [
    ("Bogotá D.C.", "Bogota DC"),
    ("Compañía", "Compania"),
    ("A & B  S.A.S.", "A  B  SAS"),
    ("Nº 1 ½™", "No 1 12TM"),
    ("Straße Øst", "Strae st"),
    ("a\xa0b", "a b"),
    ("a\x1fb\tc", "a\x1fb\tc"),
    ("-1234.50", "123450"),
    ("日本", ""),
    ("  Tienda  ", "  Tienda  "),
    ("TIENDA", "TIENDA"),
]


@pytest.mark.parametrize("raw,expected", VECTORS)
def test_clean_value(raw, expected):
    assert clean_value(raw) == expected


def test_clean_column_matches_python(spark):
    df = spark.createDataFrame([(r,) for r, _ in VECTORS] + [(None,)], "v string")
    got = [r["c"] for r in df.select(clean("v").alias("c")).collect()]
    assert got == [e for _, e in VECTORS] + [None]


def test_missing_text_becomes_token(spark):
    df = spark.createDataFrame([("Café", None), (None, "x")], "a string, b string")
    rows = clean_text_columns(df, ["a", "b"]).collect()
    assert sorted((r["a"], r["b"]) for r in rows) == [("Cafe", "nan"), ("nan", "x")]


@settings(max_examples=300, deadline=None)
@given(KNOWN_TEXT)
def test_clean_is_idempotent_and_ascii(s):
    once = clean_value(s)
    assert clean_value(once) == once
    assert once.isascii()
    assert all(ch.isalnum() or ch.isspace() for ch in once)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=30)), max_size=40))
def test_udf_agrees_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["c"] for r in df.select(clean("v").alias("c")).collect()]
    assert got == [clean_value(v) for v in values]


def test_matches_python_nfkd_on_every_known_code_point():
    import re
    import unicodedata

    import pyarrow as pa

    from sellthrough.functions.text import STRIP_PATTERN, clean_array

    strip = re.compile(STRIP_PATTERN)
    chars = [chr(cp) for cp in range(0x30000)
             if not 0xD800 <= cp <= 0xDFFF and unicodedata.category(chr(cp)) != "Cn"]
    got = clean_array(pa.array(chars, type=pa.string())).to_pylist()
    want = [strip.sub("", unicodedata.normalize("NFKD", ch)) for ch in chars]
    assert got == want
