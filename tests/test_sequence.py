"""The distributed running maximum against a brute-force loop."""

import random

from gaitlab.operators.sequence import running_max_before


def test_running_max_before_matches_brute_force(spark):
    rng = random.Random(7)
    order = rng.sample(range(5000), 600)
    rows = [(o, rng.randint(-1000, 1000)) for o in order]
    df = spark.createDataFrame(rows, "k long, v long").repartition(4)
    got = {r["k"]: r["m"] for r in running_max_before(df, "k", "v", "m", block_size=64).collect()}
    best = None
    for k, v in sorted(rows):
        assert got[k] == best
        best = v if best is None else max(best, v)
