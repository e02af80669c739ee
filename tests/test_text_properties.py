"""Title case and edge stripping against a plain-Python version on generated text (made up for the test)."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emporia.functions.text import clean_person_name, strip_whitespace

ALPHABET = "abcXYZéÉøØïÏzë' -\t  "
EDGE_SPACE = " \t\n\r\x0b\x0c\x85  "


def python_title(text: str) -> str:
    out, prev_letter = [], False
    for ch in text:
        if ch.isalpha():
            out.append(ch.upper() if not prev_letter else ch.lower())
            prev_letter = True
        else:
            out.append(ch)
            prev_letter = False
    return "".join(out)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=40))
def test_title_case_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(clean_person_name(F.col("t"))).collect()]
    want = [python_title(t.strip(EDGE_SPACE)) for t in texts]
    assert got == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=40))
def test_strip_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strip_whitespace(F.col("t"))).collect()]
    assert got == [t.strip(EDGE_SPACE) for t in texts]
