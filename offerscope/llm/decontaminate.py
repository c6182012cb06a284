"""Benchmark decontamination with suffix arrays over the training texts.

Each task cuts its documents into shards, sorts the suffixes of every shard
by their words and looks up every suffix of every benchmark item by binary
search. That yields all verbatim matches with their places, the longest one
included. Words that no benchmark item has end a match, so they share one
code, and suffixes too short for a match are left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerscope.llm.texts import ALPHANUMERIC, LOWER, find_words, row_pieces, text_bytes

#: Largest benchmark, in bytes of text, that is sent to every task.
MAX_BENCHMARK_BYTES = 64 << 20
_CODE_BITS = 21
MATCH_FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("longest_match", T.LongType()),
    T.StructField("longest_match_at", T.LongType()),
]


def match_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                    keep: list[str] | None = None, window: int = 10,
                    shard_bytes: int = 4 << 20) -> DataFrame:
    """Every document with its verbatim benchmark matches.

    `benchmark` has `item_id` and `text`. An item occurs where `window` of its
    consecutive words do, or all of them if it has fewer. Words are letters
    and digits in lower case. Added to the columns in `keep` (default: all):
    n_words; n_hit, the words within a match; items, the distinct ids that
    occur, as sorted strings; longest_match, the words of the longest match
    with one item, and longest_match_at, its first word's index (NULL without
    a match). Columns of those names are replaced. Texts that are NULL or
    without words match nothing, nor do such items; items whose id is NULL
    count as hits but aren't listed. Repeated rows are each reported.

    The benchmark goes to every task, so one above MAX_BENCHMARK_BYTES is
    refused with an error; nothing of it is ever left out.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text, more than {MAX_BENCHMARK_BYTES}")
    rows = benchmark.select(F.col("item_id").cast("string"), "text").distinct().collect()
    index = docs.sparkSession.sparkContext.broadcast(_Benchmark(rows, window))
    added = {f.name for f in MATCH_FIELDS}
    kept = [f for f in docs.schema if f.name not in added and (keep is None or f.name in keep)]
    names = [f.name for f in kept]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in row_pieces(batches, text, shard_bytes):
            found = index.value.search(shard.column(text))
            yield pa.RecordBatch.from_arrays([shard.column(n) for n in names] + found,
                                             names + [f.name for f in MATCH_FIELDS])

    columns = list(dict.fromkeys([*names, text]))
    return docs.select(*columns).mapInArrow(match, T.StructType(kept + MATCH_FIELDS))


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 10) -> DataFrame:
    """The documents without any verbatim benchmark match, columns unchanged.

    See match_benchmark; `docs` must not have columns of the names it adds.
    """
    return match_benchmark(docs, benchmark, text, window=window).where("n_hit = 0").select(*docs.columns)


class _Benchmark:
    """The items' words as codes, one after another with a 0 behind each item."""

    def __init__(self, rows: list, window: int) -> None:
        self.ids = [r[0] for r in rows]
        data, offsets = text_bytes(pa.array([r[1] for r in rows], pa.string()))
        words = find_words(LOWER[data], offsets, ALPHANUMERIC)
        self.words, codes = np.unique(words.hashes(), return_inverse=True)
        if len(self.words) >= 1 << _CODE_BITS:
            raise ValueError(f"the benchmark has {len(self.words)} distinct words, more than 2^{_CODE_BITS}")
        n = words.counts()
        item = np.repeat(np.arange(len(n)), n)
        self.codes = np.zeros(len(codes) + len(n) + 1, np.int64)
        at = np.arange(len(codes)) + item
        self.codes[at] = codes + 1
        need = np.minimum(window, n)
        left = np.repeat(words.first[1:], n) - np.arange(len(codes))
        #: Test suffixes that hold a whole window: start, item, and words needed.
        full = left >= need[item]
        self.at, self.item, self.need = at[full], item[full], need[item][full]
        self.least = int(self.need.min(initial=window))

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        i = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[i] == hashes, i + 1, 0)

    def search(self, texts: pa.Array) -> list[pa.Array]:
        """The columns of MATCH_FIELDS for one shard of texts."""
        data, offsets = text_bytes(texts)
        words = find_words(LOWER[data], offsets, ALPHANUMERIC)
        n = words.counts()
        ends = words.first[1:] + np.arange(1, len(n) + 1)  # a 0 parts the texts
        codes = np.zeros(len(words.starts) + len(n) + 1, np.int64)
        codes[np.arange(len(words.starts)) + np.repeat(np.arange(len(n)), n)] = self.encode(words.hashes())
        suffixes = suffix_array(codes, self.least)
        longest = np.zeros(len(codes), np.int64)
        edges = np.zeros(len(codes) + 1, np.int64)
        pairs = []
        lo, hi = np.zeros(len(self.at), np.int64), np.full(len(self.at), len(suffixes))
        test = np.arange(len(self.at))
        depth = 0
        while len(test := test[lo[test] < hi[test]]):
            want = self.codes[self.at[test] + depth]
            test, want = test[want > 0], want[want > 0]
            lo[test], hi[test] = (_bound(codes, suffixes, depth, lo[test], hi[test], want + more) for more in (0, 1))
            depth += 1
            found = test[(self.need[test] <= depth) & (lo[test] < hi[test])]
            if len(found):
                # Equal test suffixes have equal ranges; each range is looked at once.
                ranges, which = np.unique(lo[found] * len(codes) + hi[found], return_inverse=True)
                start, end = np.divmod(ranges, len(codes))
                places = suffixes[np.repeat(end - np.cumsum(end - start), end - start) + np.arange((end - start).sum())]
                longest[places] = depth
                whole = self.need[found] == depth
                if whole.any():
                    np.add.at(edges, places, 1)
                    np.add.at(edges, places + depth, -1)
                    doc = np.searchsorted(ends, places, "right")
                    in_range = np.repeat(np.arange(len(ranges)), end - start)
                    hits = np.unique(np.stack([in_range, doc]), axis=1)
                    items = np.unique(np.stack([which[whole], self.item[found][whole]]), axis=1)
                    pairs.append((hits, items))
        hit = np.r_[0, np.cumsum(np.cumsum(edges)[:-1] > 0)]
        bounds = np.r_[0, ends]
        names: dict[int, set] = {}
        for hits, items in pairs:
            of_range = np.searchsorted(items[0], np.arange(hits[0].max() + 2))
            for r, doc in hits.T.tolist():
                names.setdefault(doc, set()).update(items[1, of_range[r] : of_range[r + 1]].tolist())
        best = [(int(longest[a:b].max()), int(longest[a:b].argmax())) if d in names else (None, None)
                for d, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))]
        listed = [sorted({self.ids[i] for i in names.get(d, ()) if self.ids[i] is not None}) for d in range(len(n))]
        return [pa.array(n, pa.int64()), pa.array(hit[bounds[1:]] - hit[bounds[:-1]], pa.int64()),
                pa.array(listed, pa.list_(pa.string())),
                pa.array([b[0] for b in best], pa.int64()), pa.array([b[1] for b in best], pa.int64())]


def _bound(codes: np.ndarray, suffixes: np.ndarray, depth: int, lo: np.ndarray, hi: np.ndarray,
           want: np.ndarray) -> np.ndarray:
    """In each range, the first suffix whose word at `depth` is `want` or above."""
    lo, hi = lo.copy(), hi.copy()
    while len(going := np.flatnonzero(lo < hi)):
        middle = (lo[going] + hi[going]) // 2
        below = codes[suffixes[middle] + depth] < want[going]
        lo[going[below]], hi[going[~below]] = middle[below] + 1, middle[~below]
    return lo


def suffix_array(codes: np.ndarray, least: int = 1) -> np.ndarray:
    """Starts of the suffixes of `codes` in the order of their codes.

    `codes` ends with a 0; a suffix reaches up to the next 0 and is left out
    if that is under `least` codes away. Suffixes are sorted by their first
    three codes, then those still equal by twice as many each time.
    """
    zeros = np.flatnonzero(codes == 0)
    spans = np.diff(zeros, prepend=-1)
    room = np.repeat(zeros, spans) - np.arange(len(codes))
    # The tails of a kept suffix need ranks too, so its whole run is sorted.
    inner = np.flatnonzero((room > 0) & (np.repeat(spans, spans) > least))
    ranks = np.zeros(len(codes), np.int64)
    second = codes[inner + 1]
    third = np.where(second > 0, codes[np.minimum(inner + 2, len(codes) - 1)], 0)
    key = (codes[inner] << 2 * _CODE_BITS) | (second << _CODE_BITS) | third
    order = np.argsort(key, kind="stable")
    array, key = inner[order], key[order]
    known = 3
    open_ = np.arange(len(array))
    while len(open_):
        new = np.r_[True, key[1:] != key[:-1]]
        group = np.cumsum(new) - 1
        firsts = np.flatnonzero(new)
        ranks[array[open_]] = open_[firsts][group] + 1
        several = np.diff(np.r_[firsts, len(open_)]) > 1
        longer = np.logical_or.reduceat(room[array[open_]] > known, firsts)
        open_ = open_[(several & longer)[group]]
        tails = array[open_]
        # Suffixes that end here come first in their group.
        key = (ranks[tails] << 32) | np.where(room[tails] > known, ranks[np.minimum(tails + known, len(codes) - 1)], 0)
        order = np.argsort(key, kind="stable")
        array[open_], key = tails[order], key[order]
        known *= 2
    return array[room[array] >= least]
