"""Top-k search over several shards and with large numbers, and the removal of intermediate tables."""

import numpy as np
import pytest

from tagtrail.llm import tables, topk


@pytest.mark.parametrize("largest", [9, 2**29])
def test_several_shards_equal_sorting_all_scores(spark, monkeypatch, largest):
    monkeypatch.setattr(topk, "SHARD_ROWS", 60)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 20)
    vectors = np.random.default_rng(4).integers(-largest, largest, (900, 5))
    vectors[100:140] = vectors[7]
    # neighbours whose scores differ by one in over 2**53
    vectors[200:240] = vectors[8] + np.eye(5, dtype=np.int64)[np.arange(40) % 5]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    found = {tuple(r) for r in topk.top_k(table.where("vec_id % 10 = 7 or vec_id = 8"), table, 10).collect()}
    want = set()
    for q in [8, *range(7, 900, 10)]:
        scores = vectors @ vectors[q]
        order = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(order[:10], 1)}
    assert found == want


def test_kept_tables_can_be_deleted(spark):
    tables.delete_kept(spark)
    kept = tables.keep(spark.range(5), "numbers")
    (path,) = {name.rsplit("/", 1)[0] for name in kept.inputFiles()}
    assert kept.count() == 5 and tables.delete_kept(spark) == 1 and tables.delete_kept(spark) == 0
    with pytest.raises(Exception, match="(?i)not.*exist"):
        spark.read.parquet(path).count()
