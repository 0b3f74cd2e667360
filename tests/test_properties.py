"""Properties that must hold for any input (hypothesis-generated rows)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from voltline.operators.keys import dense_ids
from voltline.operators.nested import flatten_nested
from voltline.operators.upsert import merge_frames

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

small_lists = st.one_of(st.none(), st.lists(st.integers(0, 9), max_size=4))


@SETTINGS
@given(st.lists(st.tuples(small_lists, small_lists), min_size=1, max_size=8))
def test_flatten_row_count_is_product_of_array_sizes(spark, rows):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)],
                               "id int, a array<int>, b array<int>")
    expected = sum(max(1, len(a or [])) * max(1, len(b or [])) for a, b in rows)
    assert flatten_nested(df).count() == expected


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.text("abc", max_size=3)),
                min_size=0, max_size=40, unique_by=lambda r: r),
       st.integers(1, 5), st.integers(1, 4))
def test_dense_ids_are_gap_free_and_partition_independent(spark, rows, parts, ranges):
    df = spark.createDataFrame(rows, "k long, u string").repartition(parts)
    got = sorted((r.k is not None, r.k or 0, r.u, r.id)
                 for r in dense_ids(df, ["k", "u"], "id", partitions=ranges).collect())
    assert [g[3] for g in got] == list(range(1, len(rows) + 1))


keyed = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)),
                           st.one_of(st.none(), st.text("xy", max_size=2))), max_size=10)


@SETTINGS
@given(keyed, keyed)
def test_upsert_is_idempotent(spark, target, source):
    def unique_keys(rows):
        seen, out = set(), []
        for k, v in rows:
            if k is None or k not in seen:
                out.append((k, v))
                seen.add(k)
        return out
    target, src = unique_keys(target), unique_keys(source)
    t = spark.createDataFrame(target, "k long, v string")
    s = spark.createDataFrame(src, "k long, v string")
    once = merge_frames(t, s, "k")
    twice = merge_frames(once, s, "k")
    def norm(df):
        return sorted((r.k is None, r.k or 0, r.v or "") for r in df.where("k is not null").collect())
    assert norm(once) == norm(twice)
    assert once.where("k is not null").count() == len({k for k, _ in target + src if k is not None})
