from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from callstream.llm import sharding


@pytest.mark.parametrize("n", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_one_to_one(n):
    moved = sharding.permute(np.arange(n), n, seed=7)
    assert sorted(moved) == list(range(n))
    if n > 100:
        assert (moved != np.arange(n)).mean() > 0.9
        assert (moved != sharding.permute(np.arange(n), n, seed=8)).any()


def test_shards_are_even_and_slots_gapless(odd_docs):
    rows = odd_docs.union(odd_docs)
    got = sharding.shard_documents(rows, shards=5).collect()
    counts = Counter(r["shard"] for r in got)
    assert sum(counts.values()) == rows.count() and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(n))
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in odd_docs.collect()}
    assert all((r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 1,
                                                crc32(texts[r["doc_id"]])) for r in got)
    again = sharding.shard_documents(rows.repartition(3), shards=5).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_no_rows(no_docs):
    assert sharding.shard_documents(no_docs).count() == 0
