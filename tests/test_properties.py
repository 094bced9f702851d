"""Properties of deduplication and of the gold cross, on generated and real rows."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from riftlake.operators.dedup import greatest_first, latest_per_key, then_greatest

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]),
              st.one_of(st.none(), st.integers(-3, 3)),
              st.one_of(st.none(), st.integers(-3, 3)),
              st.one_of(st.none(), st.text(alphabet="xyz ", max_size=3))),
    min_size=0, max_size=25)


def _expected(rows):
    """Brute force: per key, the row with the greatest (day, revision, name), nulls lowest."""
    def rank(value):
        return (value is not None, value if value is not None else 0)

    best = {}
    for row in rows:
        key = (rank(row[1]), rank(row[2]), (row[3] is not None, row[3] or ""))
        if row[0] not in best or key > best[row[0]][0]:
            best[row[0]] = (key, row)
    return sorted((row for _, row in best.values()), key=repr)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, parts=st.integers(1, 5), seed=st.integers(0, 1000))
def test_latest_per_key_is_the_brute_force_survivor_in_any_order(spark, rows, parts, seed):
    shuffled = list(rows)
    random.Random(seed).shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "k string, day int, rev int, name string").repartition(parts)
    kept = latest_per_key(df, ["k"], [greatest_first("day"), *then_greatest("rev", "name")])
    assert sorted((tuple(r) for r in kept.collect()), key=repr) == _expected(rows)
