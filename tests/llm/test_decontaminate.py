import random
import re

import numpy as np

from offerscope.llm import decontaminate as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, n_hit string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, window=10):
    out = {}
    for doc_id, text, _ in docs:
        w, hit, ids = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            size = min(window, len(v))
            for j in range(len(v) - size + 1) if v else ():
                for i in range(len(w) - size + 1):
                    if w[i:i + size] == v[j:j + size]:
                        hit.update(range(i, i + size))
                        ids.add(str(item_id))
        out[doc_id] = (len(w), len(hit), sorted(ids))
    return out


def made_up_corpus(seed):
    rnd = random.Random(seed)
    vocabulary = ["Le", "the", "été", "x1", "of", "and", "Ünd", "zz"]
    say = lambda n: " ".join(rnd.choice(vocabulary) for _ in range(n))
    items = [(i, say(rnd.choice([1, 3, 9, 14, 30]))) for i in range(12)] + [(12, None), (13, "  ?!"), (14, say(25)), (14, say(9))]
    items.append((99, items[4][1]))
    docs = [(i, say(rnd.randrange(60)), "old") for i in range(30)]
    docs += [(i, say(5) + ", " + rnd.choice([t for _, t in items if t]) + "\n" + say(5), "old") for i in range(30, 60)]
    docs += [(60, None, None), (61, "", None), (62, "—", None), (63, say(4000), None)]
    return docs, items


def test_matches_equal_brute_force(frame):
    for seed in range(3):
        docs, items = made_up_corpus(seed)
        got = dc.match_benchmark(frame(docs, DOCS), frame(items, "item_id long, text string"), shard_bytes=2000)
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == brute(docs, items)


def test_longest_match_and_its_place(frame):
    item = " ".join(f"w{i}" for i in range(30))
    docs = [(1, "a b " + " ".join(f"W{i}" for i in range(5, 25)) + " c", None), (2, "nothing here", None)]
    got = dc.match_benchmark(frame(docs, DOCS), frame([(7, item)], "item_id long, text string"), keep=["doc_id"])
    assert got.columns == ["doc_id", "n_words", "n_hit", "items", "longest_match", "longest_match_at"]
    assert sorted(map(tuple, got.collect())) == [(1, 23, 20, ["7"], 20, 2), (2, 2, 0, [], None, None)]


def test_decontaminate_keeps_clean_documents_and_columns(frame):
    item = " ".join(f"w{i}" for i in range(12))
    docs = frame([(1, "so: " + item, "x"), (2, "clean", "y"), (2, "clean", "y"), (3, None, None)], "doc_id long, text string, lang string")
    items = frame([(1, item)], "item_id long, text string")
    got = dc.decontaminate(docs, items)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [2, 2, 3]
    assert dc.decontaminate(docs.where("false"), items).count() == 0
    assert dc.decontaminate(docs, items.where("false")).count() == 4


def test_suffix_array_is_sorted():
    rnd = np.random.default_rng(5)
    codes = np.r_[np.tile(rnd.integers(0, 4, 200), 3), 0]
    runs = lambda p: codes[p:p + np.flatnonzero(codes[p:] == 0)[0]].tolist()
    for least in (1, 2, 5):
        got = [runs(p) for p in dc.suffix_array(codes, least)]
        assert got == sorted(got)
        assert len(got) == sum(len(runs(p)) >= least for p in range(len(codes)))
