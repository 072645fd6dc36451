"""Products bought together, segments of shoppers and the fields that messages carry."""

import itertools
import json
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from eventkit.operators.associations import item_associations
from eventkit.operators.segments import add_segments
from eventkit.plans import shoppers


def test_pairs_of_large_groups_equal_brute_force(spark):
    rng = random.Random(5)
    baskets = {g: set(rng.sample(range(60), 45 if g == 0 else rng.randint(1, 6))) for g in range(80)}
    rows = [(g, f"i{i}") for g, items in baskets.items() for i in items]
    n, both = Counter(i for _, i in rows), Counter()
    for items in baskets.values():
        both.update(itertools.permutations([f"i{i}" for i in items], 2))
    want = {(a, b): (k, k / n[a]) for (a, b), k in both.items() if k >= 3}
    df = spark.createDataFrame(rows, "basket int, item string")
    got = item_associations(df, ["basket"], "item", block=7).collect()
    assert {(r.item, r.other): (r.both, r.confidence) for r in got} == want and len(got) == len(want)
    lifts = {(r.item, r.other): r.lift for r in got}
    assert all(lifts[b, a] == lift for (a, b), lift in lifts.items())
    assert item_associations(df.limit(0), ["basket"], "item").count() == 0


def cost(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(((points[labels == s] - points[labels == s].mean(axis=0)) ** 2).sum() for s in set(labels))


def least_cost(points: np.ndarray, k: int, tries: int) -> float:
    """The best of many plain k-means runs from random rows."""
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(tries):
        means = points[rng.choice(len(points), k, replace=False)]
        for _ in range(60):
            labels = ((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
            means = np.array([points[labels == s].mean(axis=0) if (labels == s).any() else means[s]
                              for s in range(k)])
        best = min(best, cost(points, labels))
    return best


def test_segments_are_near_the_best_division(spark, data_root):
    rows = shoppers.shopper_segments(spark, f"{data_root}/odd").collect()
    measures = np.array([(r.days_idle, np.log1p(r.cart_changes), np.log1p(r.views)) for r in rows])
    points = (measures - measures.mean(axis=0)) / measures.std(axis=0)
    labels = np.array([r.segment for r in rows])
    assert set(labels) == set(range(5)) and len({r.user_id for r in rows}) == len(rows)
    assert cost(points, labels) <= 1.05 * least_cost(points, 5, 40)
    events, newest = defaultdict(lambda: [set(), set()]), None
    for i, name in enumerate(("cart_events", "catalog_events")):
        for r in pq.read_table(f"{data_root}/odd/{name}.parquet", columns=["seq", "user_id"]).to_pylist():
            events[r["user_id"]][i].add(r["seq"])
    events.pop(None, None)
    assert {r.user_id: (r.cart_changes, r.views) for r in rows} == {
        user: (len(a), len(b)) for user, (a, b) in events.items()}
    assert min(r.days_idle for r in rows) >= 0


def test_segments_of_few_or_equal_rows(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 1.0, 5.0), ("c", 9.0, 5.0)], "id string, x double, y double")
    measures = {"x": df.x, "y": df.y}
    found = {r.id: r.segment for r in add_segments(df, measures, 5, tries=2).collect()}
    assert found["a"] == found["b"] != found["c"]
    assert add_segments(df.limit(0), measures, 5).collect() == []


# Message bodies made up for the test.
BODIES = [b'{"a": 1, "a": "x", "headers": {"host": null, "n": 1e999}}', b'{"a": "y"} ', b'{"a": true} {}',
          b'[1]', b'\xff{"a": 1}', b'{"a": NaN}', b"", None, b'{"\\u0061": [], "\\ud800": {}}',
          b'{"a": ' + b"9" * 5000 + b"}", b'{"headers": [{"host": 1}]}']
