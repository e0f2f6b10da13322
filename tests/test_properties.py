"""Property tests: column rules and carry-forward against plain Python models."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.functions import classify_postcode, parse_mdy
from starmart.operators import carry_forward

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

digit_text = st.text(alphabet="0123456789-:/ a", max_size=12)


def model_class(p):
    if p is None or p in ("", "0"):
        return "missing"
    if re.fullmatch(r"[0-9]{5}", p):
        return "valid"
    if re.fullmatch(r"[0-9]{5}-[0-9]{4}", p):
        return "zip_plus_4"
    if re.fullmatch(r"[0-9]{5}:[0-9]{5}", p):
        return "multiple"
    return "other"


def model_date(t):
    if t is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", t):
        return None
    m, d, y = (int(x) for x in t.split("/"))
    try:
        return dt.date(y, m, d) if y >= 1 else None
    except ValueError:
        return None


@SETTINGS
@given(st.lists(st.one_of(st.none(), digit_text, st.from_regex(r"[0-9]{5}(-[0-9]{4}|:[0-9]{5})?", fullmatch=True)),
                min_size=1, max_size=30))
def test_postcode_classes_match_the_rule(spark, codes):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "i int, p string")
    got = [r.c for r in df.select("i", classify_postcode("p").alias("c")).orderBy("i").collect()]
    assert got == [model_class(c) for c in codes]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.from_regex(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", fullmatch=True),
                          st.text(alphabet="0123456789/", max_size=11)), min_size=1, max_size=30))
def test_date_parsing_matches_the_calendar(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.d for r in df.select("i", parse_mdy("t").alias("d")).orderBy("i").collect()]
    assert got == [model_date(t) for t in texts]


@SETTINGS
@given(st.dictionaries(st.tuples(st.integers(1, 4), st.sampled_from([2005, 2006, 2010, 2015, 2016, 2017])),
                       st.integers(1, 50), min_size=1, max_size=15))
def test_carry_forward_matches_a_python_model(spark, counts):
    rows = [(z, y, n) for (z, y), n in counts.items()]
    df = spark.createDataFrame(rows, "zip long, year int, n long")
    got = {(r.zip, r.year): r.n for r in carry_forward(df, "zip", "year", "n", [(2006, 2014), (2015, 2018)]).collect()}
    want = dict(counts)
    for (z, y), n in counts.items():
        if y == 2006:
            want.update({(z, t): n for t in range(2007, 2015)})
        if y == 2015:
            want.update({(z, t): n for t in range(2016, 2019)})
    assert got == want
