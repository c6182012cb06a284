import random
import re

import numpy as np
import pyarrow as pa
import pytest

from offerscope.llm.passages import dedup_passages, recompress
from offerscope.llm.texts import NOT_SPACE, find_words, text_bytes

WORD = r"[^\x20\x09-\x0D]+"


def kept_words(rows: list[tuple], least: int) -> list[tuple]:
    """Words left of each text, by looking up every window."""
    first = {}
    split = [(i, re.findall(WORD, t or "")) for i, t in rows]
    for i, words in split:
        for k in range(len(words) - least + 1):
            w = tuple(words[k:k + least])
            first[w] = min(first.get(w, i), i)
    out = []
    for i, words in split:
        gone = {n for k in range(len(words) - least + 1) if first[tuple(words[k:k + least])] < i for n in range(k, k + least)}
        out.append((i, len(words), len(gone), [w for n, w in enumerate(words) if n not in gone]))
    return sorted(out)


@pytest.mark.parametrize("letters,least,rounds", [("ab", 4, 2), ("abcdefgh", 7, 3), ("abcdefghijklmnop", 12, 2), ("abc", 1, 1)])
def test_equals_looking_up_every_window(frame, letters, least, rounds):
    rnd = random.Random(least)
    make = lambda n: [rnd.choice(letters) for _ in range(n)]
    pool = [make(rnd.randrange(3, 30)) for _ in range(12)] + [["a"] * 40, ["a", "b"] * 15]
    rows = []
    for i in range(120):
        words = [w for _ in range(rnd.randrange(4)) for w in rnd.choice([rnd.choice(pool), make(rnd.randrange(9))])]
        rows.append((i // 2 if i % 7 == 0 else i, "".join(w + rnd.choice([" ", "\n", " \t "]) for w in words)))
    rows += [(200 + i, rows[5][1]) for i in range(9)] + [(300, "é " * 60), (301, "x é é é é é é é é é é é é")]
    got = dedup_passages(frame(rows, "doc_id long, text string"), least, rounds).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, re.findall(WORD, r.text)) for r in got) == kept_words(rows, least)


def test_odd_rows(frame):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long, "k"), (1, long, "k"), (2, None, "k"), (3, "", "k"), (None, long, "k"), (4, f" a\n{long}  z ", None), (5, "w " * 50_000, "k"), (6, long, "k")]
    got = dedup_passages(frame(rows, "doc_id long, text string, n_words string"))
    assert got.columns == ["doc_id", "text", "n_words", "n_removed"]
    found = sorted((tuple(r) for r in got.collect()), key=str)
    expected = [(1, long, 60, 0), (1, long, 60, 0), (2, None, 0, 0), (3, "", 0, 0), (None, long, 60, 0), (4, " a\nz ", 62, 60), (5, rows[6][1], 50_000, 0), (6, "", 60, 60)]
    assert found == sorted(expected, key=str)
    assert dedup_passages(frame([], "doc_id long, text string")).count() == 0


def test_symbols_depend_on_no_word_outside_their_bounds():
    rnd = random.Random(3)
    for _ in range(200):
        middle = [rnd.choice("abcd") for _ in range(30)]
        texts = [" ".join([rnd.choice("abcd") for _ in range(rnd.randrange(9))] + middle + [rnd.choice("abcd") for _ in range(rnd.randrange(9))]) for _ in range(2)]
        found = []
        for text in texts:
            words = find_words(*text_bytes(pa.array([text])), NOT_SPACE)
            at = text.replace(" ", "").index("".join(middle))
            s = recompress(words, words.hashes(), 3)
            inside = (s.low >= at) & (s.high <= at + 30)
            found.append(list(zip(s.name[inside], s.low[inside] - at, s.high[inside] - at)))
        assert found[0] == found[1] and found[0]
    assert np.all(s.high > s.low)
