"""Exact nearest-rank quantiles, forcing several narrowing rounds."""

import random

import brute
from devicelake.operators.quantiles import exact_quantiles


def test_narrowing_matches_sort(spark):
    rnd = random.Random(7)
    rows = []
    for g in range(4):
        for _ in range(3000 + g * 500):
            rows.append((g, rnd.choice([rnd.gauss(0, 1), rnd.expovariate(0.001), -rnd.random() * 50, 5.0])))
    rows += [(9, 1.0)] * 700  # one group holding a single value
    df = spark.createDataFrame(rows, "g int, v double")
    qs = [0.5, 0.95, 0.99, 0.0001]
    got = {r["g"]: r for r in exact_quantiles(df, "g", "v", qs, bins=8, final_rows=50).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for gg, v in rows if gg == g)
        r = got[g]
        assert r["n"] == len(vals) and r["max"] == vals[-1]
        for i, q in enumerate(qs):
            assert r[f"q{i}"] == brute.nearest_rank(vals, q), (g, q)
