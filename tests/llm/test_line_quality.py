import re
from collections import Counter

from offerscope.llm.line_quality import ALL_CONTENT, judge_lines


def measures(text):
    text = text or ""
    find = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    words, seen, repeats = find(text), set(), 0
    for line in text.split("\n"):
        repeats += bool(find(line)) and line in seen
        seen.add(line)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(runs)
    again = {i + k for i, r in enumerate(runs) if count[r] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(again)


def test_measures_match_a_plain_count(frame):
    long = " ".join(f"wörd{i}" for i in range(60))
    texts = [None, "", " \n\t", "a b c a b c", "x\nx\n\n x\nx", "é😀 # <b>|</b>", long, f"{long}\n{long}", "a b c d " * 40]
    rows = [(i, t) for i, t in enumerate(texts)] + [(6, long)]
    got = judge_lines(frame(rows, "doc_id int, text string"), ALL_CONTENT).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(r.text), r.text
        assert r.kept == (not r.base_failed) == (r.doc_id == 6)
