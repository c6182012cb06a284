import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from offerscope.llm import near_dedup as nd
from offerscope.llm.components import connected_components


def classes(n, links):
    """Plain union-find: the least member of each item's class."""
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(n)]


def made_up_texts(seed=1):
    rnd = random.Random(seed)
    say = lambda n: [f"w{rnd.randrange(3000)}" for _ in range(n)]
    texts = [" ".join(say(rnd.randrange(1, 300))) for _ in range(60)]
    for _ in range(12):
        base = say(rnd.randrange(40, 300))
        for _ in range(rnd.choice([2, 3, 25])):
            words = list(base)
            for _ in range(rnd.randrange(1 + len(base) // 50)):
                words[rnd.randrange(len(words))] = f"new{rnd.random()}"
            texts.append(" ".join(words))
    texts += [texts[0], texts[0].upper() + "!", "", "—", None, "one two", "One, two", "one three"]
    return texts


def test_classes_equal_brute_force(frame):
    texts = made_up_texts()
    s = nd.shingle(pa.array(texts, pa.string()))
    docs = frame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, class string")
    weights = nd.document_frequencies(docs).weights(s)
    bags = [dict(zip(s.hashes[a:b].tolist(), weights[a:b].tolist())) for a, b in itertools.pairwise(s.first)]
    links = []
    for (i, a), (j, b) in itertools.combinations(enumerate(bags), 2):
        common = sum(min(a[h], b[h]) for h in a.keys() & b.keys())
        if common >= nd.SIMILAR * (sum(a.values()) + sum(b.values()) - common) - 1e-4:
            links.append((i, j))
    got = {r.doc_id: r.class_id for r in nd.near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == classes(len(texts), links)
    left = nd.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(got.values())


def test_all_pairs_within_a_large_family(frame, monkeypatch):
    # Made-up texts: three quarters of each are one passage, and each text of the second half is also close to one of the first.
    monkeypatch.setattr(nd, "RARE", 1)  # all shingles weigh the same, as in a family that is a small part of a corpus
    rnd = random.Random(5)
    say = lambda n: [f"w{rnd.random()}" for _ in range(n)]
    passage, n = say(304), 400
    own = [say(96) for _ in range(n)]
    texts = [" ".join(passage + x) for x in own] + [" ".join(passage + x[:-42] + say(42)) for x in own]
    docs = frame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in nd.near_duplicates(docs).collect()}
    assert got == {i: i % n for i in range(2 * n)}


def test_samples_agree_as_often_as_texts_are_alike():
    words = [f"w{i}" for i in range(2000)]
    changed = [w if i % 40 else f"x{i}" for i, w in enumerate(words)]
    s = nd.shingle(pa.array([" ".join(words), " ".join(changed)]))
    agreeing = []
    for salt in range(30):
        s.hashes = np.concatenate([s.hashes[a:b] for a, b in itertools.pairwise(s.first)]) + np.uint64(salt)
        a, b = nd.sample(s, np.ones(len(s.hashes), np.float32))
        agreeing.append((a == b).mean())
    common = len(np.intersect1d(s.hashes[:s.first[1]], s.hashes[s.first[1]:]))
    assert np.mean(agreeing) == pytest.approx(common / (len(s.hashes) - common), abs=0.04)


def test_packed_signatures_agree_in_as_many_places(frame):
    rnd = np.random.default_rng(4)
    a = rnd.integers(-2**31, 2**31, (50, nd.PLACES)).astype(np.int32)
    b = np.where(rnd.random(a.shape) < 0.5, a, a + 1).astype(np.int32)
    rows = list(zip(range(50), nd.pack(a).tolist(), nd.pack(b).tolist()))
    got = frame(rows, "i int, a array<long>, b array<long>").select("i", nd.agreeing("a", "b").alias("n")).collect()
    assert [r.n for r in sorted(got)] == (a == b).sum(axis=1).tolist()
    alike = (a == b).reshape(50, nd.BANDS, nd.BAND_ROWS).all(axis=2)
    assert ((nd.bands(a) == nd.bands(b)) == alike).all()


def test_rare_rows(frame):
    schema = "doc_id long, text string"
    assert nd.near_duplicates(frame([], schema)).count() == 0
    got = nd.near_duplicates(frame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "d"), (5, "e " * 50000)], schema))
    found = defaultdict(list)
    for r in got.collect():
        found[r.class_id, r.class_size].append(r.doc_id)
    assert found == {(1, 3): [1, 1, None], (None, 1): [None], (5, 1): [5]} or sorted(map(str, found[1, 3])) == ["1", "1", "None"]


def test_components_of_long_chains_and_stars(frame):
    rnd = random.Random(3)
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    edges += [(rnd.randrange(200, 300), rnd.randrange(200, 300)) for _ in range(60)]
    expected = classes(300, edges)
    got = {r.node: r.component for r in connected_components(frame(edges, "a long, b long")).collect()}
    assert got == {i: expected[i] for a, b in edges if a != b for i in (a, b)}


def test_no_step_is_one_large_query(frame, monkeypatch):
    # All stages of a query can run side by side, and the driver program holds their tasks.
    docs, shuffles = frame(list(enumerate(made_up_texts())), "doc_id long, text string"), []
    checkpoint = type(docs).checkpoint

    def counting(df):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return checkpoint(df)

    monkeypatch.setattr(type(docs), "checkpoint", counting)
    nd.near_duplicates(docs)
    assert max(shuffles) <= 12, shuffles
