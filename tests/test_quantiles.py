import random
import statistics

import pytest

from acctstrata.operators.quantiles import exact_median


def test_exact_median_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    sizes = {"hot": 5000, "mid": 333, "tiny": 1, "two": 2, "ties": 400, "signs": 900}
    for g, n in sizes.items():
        for i in range(n):
            if g == "ties":
                v = float(rnd.choice([1, 2, 2, 3]))
            elif g == "signs":
                v = round(rnd.uniform(-1500, 1200), 2)
            else:
                v = round(rnd.lognormvariate(5, 1), 2)
            rows.append((g, v))
    rows += [("hot", None), ("nulls", None), (None, 4.0), (None, 6.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v").collect()}
    expected = {}
    for g in set(r[0] for r in rows):
        vals = [v for k, v in rows if k == g and v is not None]
        if vals:
            expected[g] = statistics.median(vals)
    assert got.keys() == expected.keys()
    for g in expected:
        assert got[g] == pytest.approx(expected[g], rel=1e-12, abs=1e-12), g


def test_exact_median_without_groups(spark):
    df = spark.createDataFrame([(float(v),) for v in range(101)], "v double")
    assert exact_median(df, [], "v").collect()[0]["median"] == 50.0
