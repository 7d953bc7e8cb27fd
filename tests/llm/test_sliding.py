import random

from pyspark.sql.functions import col, greatest, lit, size

from riskloom.llm.sliding import count_distinct_per_window, positions_by_value
from tests.support import make_df


def test_distinct_counts_per_window_match_set_sizes(spark):
    rng = random.Random(1)
    lists = [
        rng.choices(["a", "b", "c", "", None], k=rng.randint(0, 30)) for _ in range(200)
    ] + [[], ["a"] * 9]
    df = make_df(
        spark,
        "items array<string>, span int",
        [(items, rng.randint(1, 12)) for items in lists],
    )
    num_windows = greatest(size("items") - col("span"), lit(0)) + 1
    counts = count_distinct_per_window(
        positions_by_value(col("items")), col("span"), num_windows
    )
    for items, span, actual in df.withColumn("counts", counts).collect():
        assert actual == [
            len(set(items[start : start + span]))
            for start in range(max(len(items) - span, 0) + 1)
        ]
