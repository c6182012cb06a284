import itertools
import random

import numpy as np

from offerscope.llm.sharding import cut_points, shard_documents


def test_largest_shard_is_as_small_as_can_be():
    rnd = random.Random(2)
    for _ in range(200):
        sizes = [rnd.choice([1, 3, 10, 40]) for _ in range(rnd.randrange(1, 9))]
        shards = rnd.randrange(1, 5)
        largest = lambda cuts: max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cuts, len(sizes)]))
        cuts = cut_points(np.array(sizes), shards).tolist()
        assert len(cuts) == shards - 1 and cuts == sorted(cuts)
        assert largest(cuts) == min(largest(c) for c in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
        if len(sizes) >= shards:
            assert len({0, *cuts, len(sizes)}) == shards + 1


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(frame):
    rows = [(i, f"text {i % 70}" * (i % 9), 5) for i in range(500)] + [(None, None, 1), (3, "", 2), (3, "", 2), (600, "long " * 30000, 1)]
    got = shard_documents(frame(rows, "doc_id long, text string, slot int"), 8).toPandas()
    assert len(got) == len(rows)
    assert (got.groupby(got.text.fillna("")).shard.nunique() == 1).all()
    for _, slots in got.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    assert shard_documents(frame([], "doc_id long, text string")).count() == 0
