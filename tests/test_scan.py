import os
import random

import pytest
from pyspark.sql import functions as F

from basketry.operators.scan import running_aggregates
from basketry.session import checkpoint_root, durable


def brute_force(rows, inclusive):
    out = {}
    for g, o, a, b in rows:
        earlier = [r for r in rows if r[0] == g and (r[1] <= o if inclusive else r[1] < o)]
        out[(g, o)] = (
            sum(r[2] or 0 for r in earlier),
            max((r[3] for r in earlier if r[3] is not None), default=None),
        )
    return out


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_match_brute_force(spark, inclusive):
    rng = random.Random(3)
    # Random groups with gaps and repeated order values; one group is much larger.
    rows = [
        (g, rng.randint(0, 60), rng.choice([None, -2, 1, 5]), rng.choice([None, 3, 7, 11]))
        for g in range(6)
        for _ in range(120 if g == 0 else rng.randint(0, 15))
    ]
    df = spark.createDataFrame(rows, "g bigint, o bigint, a bigint, b bigint")
    expected = brute_force(rows, inclusive)
    specs = [("a", "run_a", "sum"), ("b", "run_b", "max")]
    for width in (None, 1, 4, 1000):
        got = running_aggregates(df.repartition(5), ["g"], "o", specs, inclusive, width)
        assert got.columns == ["g", "o", "a", "b", "run_a", "run_b"]
        assert {(r["g"], r["o"]): (r["run_a"], r["run_b"]) for r in got.collect()} == expected


def test_running_aggregates_refuse_unknown_kinds(spark):
    df = spark.createDataFrame([(1, 1, 1)], "g bigint, o bigint, a bigint")
    with pytest.raises(ValueError):
        running_aggregates(df, ["g"], "o", [("a", "x", "avg")])


def test_stored_copies_are_compressed(spark):
    def stored_bytes():
        folder = checkpoint_root(spark).removeprefix("file:")
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)

    rows = spark.range(20_000).select("id", F.lit("page " * 20).alias("text"), F.struct(F.col("id").alias("at")).alias("last"))
    before = stored_bytes()
    copy = durable(rows)
    assert stored_bytes() - before < 20_000 * 100 / 5
    assert sorted(copy.collect()) == sorted(rows.collect())
