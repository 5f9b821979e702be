"""The hot-key split join returns exactly the plain join, with or without hot keys."""

import pytest

from ordertide.operators.joins import hot_keys, join_dimension
from tests.oracle import normalised


@pytest.mark.parametrize("hot_share", [0.001, 0.1, 0.9])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_split_join_equals_plain_join(spark, how, hot_share):
    """With these shares every key is hot, one is, and none is."""
    facts = [(i, "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{i % 40}")) for i in range(3000)]
    facts_df = spark.createDataFrame(facts, "id long, key string")
    dim_df = spark.createDataFrame([(f"k{i}", i) for i in range(0, 40, 2)] + [("hot", -1)], "key string, attr int")
    got = join_dimension(facts_df, dim_df, "key", how, hot_share)
    want = facts_df.join(dim_df, "key", how)
    assert normalised(got.select("id", "key", "attr").collect()) == normalised(want.select("id", "key", "attr").collect())
    assert [r["key"] for r in hot_keys(facts_df, "key", 0.1).collect()] == ["hot"]
