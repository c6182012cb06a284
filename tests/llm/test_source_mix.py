import random
from collections import Counter, defaultdict

import pytest

from offerscope.llm.source_mix import mix_documents, source_targets


def fill(sizes: dict, weights=(5, 2, 1), share=1.5, most=2) -> dict:
    """Targets by sharing again and again what full sources leave over."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


def test_targets_equal_sharing_step_by_step(frame):
    rnd = random.Random(1)
    for n in (1, 2, 7, 20):
        sizes = {None if i == 3 else f"s{i}": rnd.randrange(1, 10 ** rnd.randrange(1, 6)) for i in range(n)}
        got = source_targets(frame(list(sizes.items()), "source string, source_size long")).collect()
        assert {r.source: r.target for r in got} == pytest.approx(fill(sizes))


def test_mix_takes_whole_documents_near_the_targets(frame):
    rnd = random.Random(2)
    rows = [(i, rnd.choice(["a", "a", "a", "b", "c", None]), "w\n" * rnd.randrange(60), i % 3, "kept") for i in range(400)]
    rows += [(400, "a", None, 0, "kept"), (401, "d", "", 0, "kept"), (None, "b", "no id", 0, None)]
    docs = frame(rows, "doc_id long, source string, text string, size int, target string")
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    found = Counter(map(tuple, mixed.collect()))
    assert found == Counter(map(tuple, mix_documents(docs.repartition(5)).collect()))
    words = lambda text: len((text or "").split())
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in rows:
        sizes[row[1]] += words(row[2])
        taken[row[1]] += found[row] * words(row[2])
        assert found[row] <= 2
    assert found.keys() <= set(rows)
    for source, target in fill(sizes).items():
        assert abs(taken[source] - target) <= 30.5


def test_no_documents(frame):
    assert mix_documents(frame([], "doc_id long, source string, text string")).count() == 0
