"""Distributed ranks equal the window functions over whole groups."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from costlens.operators.ranking import ntile_of, ranked


def made_up(spark, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 else rnd.choice(["a", "b", "c"])
        v = None if rnd.random() < 0.05 else float(rnd.choice([rnd.randint(0, 50), 7, 7, 7]))
        rows.append((g, f"p{i:05d}", v))
    rows.append(("single", "p99999", 1.0))
    return spark.createDataFrame(rows, "g string, id string, v double")


def test_ranked_matches_window_functions(spark):
    df = made_up(spark)
    got = ranked(df, ["g"], "v", descending=True, tie_breaker=["id"], buckets=16)
    got = got.withColumn("tile", ntile_of("row_number", "group_size", 4))
    w = Window.partitionBy("g")
    valued = df.filter(F.col("v").isNotNull())
    want = valued.select(
        "g", "id",
        F.rank().over(w.orderBy(F.col("v").desc())).alias("w_rank"),
        F.row_number().over(w.orderBy(F.col("v").desc(), "id")).alias("w_row"),
        F.percent_rank().over(w.orderBy(F.col("v").desc())).alias("w_pct"),
        F.ntile(4).over(w.orderBy(F.col("v").desc(), "id")).alias("w_tile"),
    )
    j = got.join(want, ["g", "id"], "full")
    bad = j.filter(
        ~(F.col("rank").eqNullSafe(F.col("w_rank")) & F.col("row_number").eqNullSafe(F.col("w_row"))
          & F.col("tile").eqNullSafe(F.col("w_tile"))
          & (F.col("w_pct").isNull() | (F.abs(F.col("percent_rank") - F.col("w_pct")) < 1e-12)))
    )
    assert bad.count() == 0
    assert got.count() == df.count()
    assert got.filter(F.col("v").isNull() & F.col("rank").isNotNull()).count() == 0
