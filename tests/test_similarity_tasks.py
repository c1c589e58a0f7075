"""The set similarity join scales task count, not task size, with the number of pairs. Test words are synthetic."""

from fractions import Fraction

from shelfwatch.operators import similarity
from tests.support import physical_plan, collect_tuples


def test_partition_count_scales_with_pair_count(spark, monkeypatch):
    rows = [
        (n, "ab"[n % 2], [f"{letter}{n // 2}" for letter in "vwxyz"]) for n in range(28)
    ]
    sets_df = spark.createDataFrame(
        rows, "set_id bigint, source string, words array<string>"
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 1)
    pairs_df = similarity.find_similar_sets(sets_df, Fraction(4, 5))
    assert physical_plan(pairs_df).count(", 14), REPARTITION_BY_NUM") == 4
    assert sorted(collect_tuples(pairs_df)) == [
        (n + 1, n, 1.0) for n in range(0, 28, 2)
    ]
