import random
import re
import time

from offerscope.llm.secret_scan import KINDS, scan_secrets

# Every credential here is made up for the test.
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
BASE = [(ASSIGN, lambda m: len(m[2]) >= 6), (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20), (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)]


def base(text):
    return sorted((m.start(), i, m.end()) for i, (p, good) in enumerate(BASE) for m in p.finditer(text or "") if good(m))


def test_base_spans_and_random_strings(frame):
    rnd = random.Random(4)
    pick = lambda symbols, n: "".join(rnd.choice(symbols) for _ in range(n))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts = ["é😀 password = 'hunter22' x", "secret=token=abcdefgh", "password=token = abcdefg", "PassWord:abc", "AKIA" + "A" * 15, "zAKIAAKIA" + "B7" * 9, "f" * 23, "🙂" + "0f" * 12 + "g" + "ab" * 20, None, "", "token=" * 300, "API_KEY : \"a.b-c_d=\""]
    hidden = [f"see {pick(letters, 40)} there" for _ in range(20)]
    plain = [f"see {'section' + str(i) + '/of/the/handbook/for/new/readers'} there" for i in range(20)]
    rows = [(i, t) for i, t in enumerate(texts + hidden + plain)]
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in scan_secrets(frame(rows, "doc_id int, text string")).collect()}
    for i, t in rows:
        assert [s for s in got[i] if s[1] < 3] == base(t), t
    found = lambda some: sum([(4, KINDS.index("random"), 44)] == got[i] for i in some)
    first = len(texts)
    assert found(range(first, first + 20)) >= 18
    assert not any(got[i] for i in range(first + 20, first + 40))
    assert scan_secrets(frame([], "doc_id int, text string")).count() == 0


def test_ordinary_names_are_no_secrets(frame):
    rnd = random.Random(7)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    names = ["customerOrderHistory2024", "Wonderful_Summer_Holiday_2019", "the-quick-brown-fox-2", "ProductDetailPageView7", "HttpRequestHandlerVersion2", "annual-report-2023-final-version"]
    keys = ["".join(rnd.choice(letters) for _ in range(n)) for n in (24, 32, 40, 64) for _ in range(10)]
    got = {r.t: [tuple(s) for s in r.secrets] for r in scan_secrets(frame([(t,) for t in names + keys], "t string"), "t").collect()}
    assert not any(got[t] for t in names)
    assert sum(got[t] == [(0, KINDS.index("random"), len(t))] for t in keys) >= 38


def test_many_matches_in_one_text(frame):
    text = " ".join(f"token={i:06d} é" for i in range(20000))
    start = time.monotonic()
    found = scan_secrets(frame([(text,)], "text string")).first().secrets
    assert [tuple(s) for s in found] == base(text)
    assert time.monotonic() - start < 20
