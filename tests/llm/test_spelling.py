import random
from collections import Counter

import pytest

from offerscope.llm.spelling import group_spellings, letter_runs


def is_near(a: str, b: str) -> bool:
    """One letter inserted, deleted or replaced, by trying each."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) and len(a) + 1 == len(b)


def by_brute_force(words: list[str], least_letters: int, least_count: int, ratio: int) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= least_letters and n >= least_count}
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * n else None
    out = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return out


def test_equals_comparing_all_words(frame):
    rnd = random.Random(5)
    # Made-up words over three letters, so that many are near and letters repeat.
    words = ["".join(rnd.choice("abé") for _ in range(rnd.randrange(1, 7))) for _ in range(300)]
    rows = [w for w in words for _ in range(int(1.6 ** rnd.randrange(12)))]
    for least_letters, least_count, ratio in [(3, 2, 2), (1, 1, 3)]:
        got = group_spellings(frame([(w,) for w in rows] + [(None,), ("",)], "word string"), least_letters, least_count, ratio)
        assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        found = [tuple(r) for r in got.collect()]
        assert len(found) == len(set(found))
        assert set(found) == by_brute_force(rows, least_letters, least_count, ratio)


def test_chains_lead_to_the_last_form(frame):
    words = ["carpets"] * 500 + ["carpet"] * 90 + ["carpt"] * 9 + ["crpt"] * 1
    found = {r.word: (r.form, r.root) for r in group_spellings(frame([(w, 1) for w in words], "word string, n int"), 4, 1, 5).collect()}
    assert found == {"carpets": (None, "carpets"), "carpet": ("carpets", "carpets"), "carpt": ("carpet", "carpets"), "crpt": ("carpt", "carpets")}


def test_empty_and_wrong_arguments(frame):
    assert group_spellings(frame([], "word string")).count() == 0
    with pytest.raises(ValueError):
        group_spellings(frame([], "word string"), ratio=1)


def test_letter_runs(frame):
    rows = [(1, "Été ABC-d1e\nЖx"), (2, None), (3, ""), (4, "x" * 100_000)]
    found = sorted((r.doc_id, r.word) for r in letter_runs(frame(rows, "doc_id long, text string"), "doc_id").collect())
    assert found == [(1, "abc"), (1, "d"), (1, "e"), (1, "x"), (1, "Été"), (4, "x" * 100_000)]
