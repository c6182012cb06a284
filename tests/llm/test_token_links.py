import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from offerscope.llm.token_links import Tokenizers, align_tokens

FOLDER = os.environ["TOKENIZER_DIR"]


def reference(rows: list[tuple]) -> tuple[list[tuple], dict]:
    """All links listed one by one, with the tokenizers' own libraries."""
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    # Byte-level tokens write printable bytes as themselves and the others from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    docs, counts = [], Counter()
    for doc_id, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        whole = (" " + (text or "")).encode()
        if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            docs.append((doc_id, [], [], []))
            continue
        groups, i, j = [], 0, 0
        while i < len(a):
            i0, j0, x, y = i, j, len(bytes_a[i]), len(bytes_b[j])
            i, j = i + 1, j + 1
            while x != y:
                if x < y:
                    x, i = x + len(bytes_a[i]), i + 1
                else:
                    y, j = y + len(bytes_b[j]), j + 1
            groups.append((a[i0:i], b[j0:j]))
        counts.update({(p, q) for x, y in groups for p in x for q in y})
        docs.append((doc_id, a, b, groups))
    best = defaultdict(int)
    for (p, _), n in counts.items():
        best[p] = max(best[p], n)
    out = []
    for doc_id, a, b, groups in docs:
        linked = [(p, q) for x, y in groups for p in x for q in y]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((doc_id, len(a), len(b), len(groups), len(linked), sum(counts[x] == best[x[0]] for x in linked), sum(counts[x] for x in linked),
                    hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return out, counts


@pytest.fixture(scope="module")
def files() -> Tokenizers:
    return Tokenizers.read(f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model")


@pytest.mark.parametrize("often", [1.0, 1 / 400, 0.0])
def test_equals_listing_all_links(frame, files, monkeypatch, often):
    monkeypatch.setattr("offerscope.llm.token_links.OFTEN", often)
    rnd = random.Random(4)
    parts = ["the ", "reading", "Überraschung", "\n\n", "  ", "naïve ", "数学", "🙂", "12345 ", "<|endoftext|>", "<s>", "\t", "don't ", "ing", "xqzj", "Год", "é", "\r\n", "<0x0A>"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(12))) for _ in range(60)]
    texts += [None, "", " ", "a▁b", "=" * 3000, "a" * 5001, "ab " * 4000, texts[3], texts[3]]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, texts[5])]
    docs, pairs = align_tokens(frame([(*r, 7) for r in rows], "doc_id long, text string, n_a int"), files)
    expected, counts = reference(rows)
    assert sorted(map(tuple, docs.collect()), key=str) == sorted(expected, key=str)
    assert {(r.a, r.b): r.n for r in pairs.collect()} == counts


def test_no_documents(frame, files):
    docs, pairs = align_tokens(frame([], "doc_id long, text string"), files)
    assert docs.count() == pairs.count() == 0
