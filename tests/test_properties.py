"""Properties: exact scoring does not depend on partitioning; cost text parsing
agrees with a plain Python reading of the same rule."""

import math
import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_root
from tillroll.functions.costs import cost_value, spells_number
from tillroll.operators import lines, scoring
from tillroll.tables import Tables

PLAIN_NUMBER = re.compile(r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$")


def python_cost(text):
    if text is None or not PLAIN_NUMBER.match(text):
        return None
    return float(text.strip())


def test_scores_identical_across_partitionings(spark):
    t = Tables(spark, os.path.join(data_root(), "odd"))
    results = []
    for n in (1, 5, 23):
        rows = scoring.score_customers(t.baskets.repartition(n), t.products.repartition(n)).collect()
        results.append(sorted((r[0] or "", -1.0 if r[1] is None else r[1], r[2]) for r in rows))
    assert results[0] == results[1] == results[2]


def test_flattening_keeps_every_element(spark):
    t = Tables(spark, os.path.join(data_root(), "odd"))
    elements = t.baskets.select(F.sum(F.coalesce(F.size("items"), F.lit(0)))).collect()[0][0]
    assert lines.flatten_baskets(t.baskets).count() == elements


cost_texts = st.one_of(
    st.none(),
    st.text(alphabet=" 0123456789.,+-eEnNaAdf/", max_size=12),
    st.builds(
        lambda pad1, num, pad2: f"{' ' * pad1}{num}{' ' * pad2}",
        st.integers(0, 2),
        st.floats(min_value=0.001, max_value=1e6, allow_nan=False).map(repr),
        st.integers(0, 2),
    ),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(cost_texts, min_size=20, max_size=60))
def test_cost_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "cost string")
    got = [(r[0], r[1], r[2]) for r in df.select("cost", cost_value("cost"), spells_number("cost")).collect()]
    for text, value, spelled in got:
        want = python_cost(text)
        if want is None:
            assert value is None, text
        else:
            assert spelled and value is not None and math.isclose(value, want, rel_tol=1e-15), text


keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "hot", "A", " a"]))


@settings(max_examples=6, deadline=None)
@given(
    fact_keys=st.lists(keys, min_size=1, max_size=40),
    dim_rows=st.lists(st.tuples(keys, st.integers(0, 3)), max_size=8),
    hot=st.lists(st.sampled_from(["a", "hot", "zz"]), max_size=3),
)
def test_split_join_equals_plain_join(spark, fact_keys, dim_rows, hot):
    from compare import assert_same_rows
    from tillroll.operators import joins

    fact = spark.createDataFrame([(k, i) for i, k in enumerate(fact_keys)], "k string, v int")
    dim = spark.createDataFrame(dim_rows, "k string, d int")
    hot_df = spark.createDataFrame([(h,) for h in hot], "k string")
    for how in ("left", "inner"):
        got = joins.split_join(fact, dim, "k", how, hot_df).select("k", "v", "d").collect()
        want = fact.join(dim, "k", how).select("k", "v", "d").collect()
        assert_same_rows(got, want)


def test_equal_ratios_are_equal_values(spark):
    from tillroll.functions.costs import exact_ratio

    rows = [(10 * k, 3 * k) for k in (1, 7, 1000, 10**9)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select(exact_ratio(df.n.cast("decimal(38,18)"), df.d.cast("decimal(20,0)"))).distinct().collect()
    assert [str(r[0]) for r in got] == ["3." + "3" * 18]
