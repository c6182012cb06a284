import random

from offerscope.llm.line_dedup import align, common_lines, dedup_lines, shared_blocks

LONG = [f"This is passage {i} with quite a few words in its only line, which makes {i} of them." for i in range(6)]


def test_blocks_go_from_later_documents(frame):
    both = "\n".join(LONG[:3])
    rows = [(1, both), (2, f"new start\n\n{both}\nnew end"), (3, "new start\nown words"), (4, both), (4, both), (5, "\n".join([LONG[2], "x", LONG[4], LONG[0], LONG[1]])),
            (6, None), (7, ""), (None, both), (8, LONG[4] + "\n" + LONG[5]), (9, "a b " * 20000)]
    got = dedup_lines(frame([(*r, "k") for r in rows], "doc_id long, text string, earlier string"))
    assert got.columns == ["doc_id", "text", "n_cut", "earlier"]
    found = sorted(((r.doc_id or 0, r.text, r.n_cut, r.earlier) for r in got.collect()), key=str)
    expected = [(0, both, 0, None), (1, both, 0, None), (2, "new start\n\nnew end", 3, [1]), (3, rows[2][1], 0, None), (4, "", 3, [1]), (4, "", 3, [1]),
                (5, f"{LONG[2]}\nx\n{LONG[4]}", 2, [1]), (6, None, 0, None), (7, "", 0, None), (8, rows[9][1], 0, None), (9, rows[10][1], 0, None)]
    assert found == sorted(expected, key=str)
    assert dedup_lines(frame([], "doc_id long, text string")).count() == 0


def test_alignment_grows_over_repeated_lines():
    assert align([9, 1, 1, 2, 3, 8], [1, 1, 2, 3, 7, 9]) == [(1, 0, 4)]
    assert align([1, 1], [5, 1, 1, 1]) == [(0, 1, 2)]
    assert sorted(common_lines([4, 5, 0, 1, 2], [9] * 5, [1, 2, 3, 4, 5], 18)) == [0, 1, 3, 4]
    assert common_lines([4, 5, 0], [9] * 3, [4, 7, 5], 18) == []


def test_blocks_beside_a_longer_chain_of_short_lines():
    # 1 is a passage, 2 and 3 are short lines on its other side.
    assert common_lines([1, 2, 3], [60, 2, 2], [2, 3, 1], 25) == [0]
    # The passage 4, 5 occurs twice in the later document; only 2 is unique in both.
    assert sorted(common_lines([4, 5, 9, 4, 5, 2], [20, 20, 1, 20, 20, 1], [2, 8, 4, 5], 25)) == [0, 1, 3, 4]
    assert sorted(common_lines([2, 6, 1, 7], [1, 3, 30, 2], [6, 1, 7, 2, 0], 25)) == [1, 2, 3]


def test_every_common_block_is_found():
    rnd = random.Random(2)
    for _ in range(3000):
        size = [rnd.choice([1, 2, 9]) for _ in range(6)]
        later, earlier = ([rnd.randrange(6) for _ in range(rnd.randrange(12))] for _ in range(2))
        left = sorted(set(range(len(later))) - set(common_lines(later, [size[h] for h in later], earlier, 12)))
        runs = [left[i:j] for i in range(len(left)) for j in range(i + 1, len(left) + 1) if left[j - 1] - left[i] == j - 1 - i]
        held = {tuple(earlier[i:j]) for i in range(len(earlier)) for j in range(i + 1, len(earlier) + 1)}
        assert not [r for r in runs if sum(size[later[n]] for n in r) >= 12 and tuple(later[n] for n in r) in held]


def test_block_whose_lines_all_occur_alone_before(frame):
    block = [f"line {i} has seven words in it" for i in range(4)]
    rows = [*((i, f"own {i}\n{line}") for i, line in enumerate(block)), (100, "\n".join(["first", *block])), (200, "\n".join([*block, "last"]))]
    got = {r.doc_id: (r.text, r.earlier) for r in dedup_lines(frame(rows, "doc_id long, text string")).collect()}
    assert got == {**{i: (t, None) for i, t in rows}, 200: ("last", [100])}


def test_all_documents_against_brute_force(frame):
    rnd = random.Random(5)
    lines = ["a", "b", "c d", "e f g h", "i j k l m n o", "p q r"]
    rows = [(i, [rnd.choice(lines) for _ in range(rnd.randrange(9))]) for i in range(120)]
    got = {r.doc_id: r for r in shared_blocks(frame([(i, "\n".join(t)) for i, t in rows], "doc_id long, text string"), 8).collect()}
    runs = lambda t: {(i, j): tuple(t[i:j]) for i in range(len(t)) for j in range(i + 1, len(t) + 1) if len(" ".join(t[i:j]).split()) >= 8}
    held = set()
    for i, text in rows:
        cut = set(got[i].cut) if i in got else set()
        shared = [range(*at) for at, run in runs(text).items() if run in held]
        assert cut <= {n for run in shared for n in run}
        assert all(cut & set(run) for run in shared)
        held |= set(runs(text).values())
