"""Removing blocks of lines that a document shares with an earlier one.

Hashes of lines, joined to the shortest runs that are long enough to be cut,
point each document to the earliest one with such a run. So any block that an
earlier document has is met in full in some partner, even if each of its lines
alone occurs earlier still. The pairs are aligned by patience diff on their line hashes;
common blocks, and those that the alignment passes over because they moved or
repeat, are deleted from the later document. Every deleted line stays
in the earliest document that has it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.llm.texts import NOT_SPACE, find_words, row_pieces, run_hashes, text_bytes

PIECE_BYTES = 1 << 20
_NOT_BREAK = np.arange(256) != ord("\n")


def align(later: list[int], earlier: list[int]) -> list[tuple[int, int, int]]:
    """Blocks (start in later, start in earlier, length) that two documents
    share in the same order.

    Lines that are unique in both anchor the alignment (all common lines if
    none is), by their longest rising sequence; blocks grow from the anchors.
    """
    count, other = Counter(later), Counter(earlier)
    place = {line: j for j, line in reversed(list(enumerate(earlier)))}
    anchors = [(i, place[h]) for i, h in enumerate(later) if count[h] == other[h] == 1]
    first = {line: i for i, line in reversed(list(enumerate(later)))}
    anchors = anchors or [(i, place[h]) for h, i in sorted(first.items(), key=lambda x: x[1]) if h in place]
    tails, ends, back = [], [], [-1] * len(anchors)
    for n, (_, j) in enumerate(anchors):
        k = bisect_left(tails, j)
        tails[k:k + 1], ends[k:k + 1] = [j], [n]
        back[n] = ends[k - 1] if k else -1
    chain, n = [], ends[-1] if ends else -1
    while n >= 0:
        chain.append(anchors[n])
        n = back[n]
    blocks, i_end, j_end = [], 0, 0
    for i, j in reversed(chain):
        if i < i_end or j < j_end:
            continue
        while i > i_end and j > j_end and later[i - 1] == earlier[j - 1]:
            i, j = i - 1, j - 1
        start = i, j
        while i < len(later) and j < len(earlier) and later[i] == earlier[j]:
            i, j = i + 1, j + 1
        blocks.append((*start, i - start[0]))
        i_end, j_end = i, j
    return blocks


def least_blocks(words: list[int], least_words: int) -> Iterator[tuple[int, int]]:
    """Start and end of the shortest block of `least_words` or more from each line on, and up to each line."""
    sums = [0, *accumulate(words)]
    for i in range(len(words)):
        if (end := bisect_left(sums, sums[i] + least_words)) < len(sums):
            yield i, end
        if (start := bisect_right(sums, sums[i + 1] - least_words) - 1) >= 0:
            yield start, i + 1


def common_lines(later: list[int], words: list[int], earlier: list[int], least_words: int) -> list[int]:
    """Indices of the later document's lines in common blocks of `least_words` or more.

    The rest is aligned again until nothing is found. What then remains is
    compared block by block, as a longer chain of short lines can hide a block
    that moved, and a repeated one may have no anchor.
    """
    found, parts, known = [], [(0, len(later))], None
    while parts:
        a, b = parts.pop()
        cut = [(a + i, a + i + n) for i, _, n in align(later[a:b], earlier) if sum(words[a + i:a + i + n]) >= least_words]
        for start, end in cut:
            found.extend(range(start, end))
        if cut:
            edges = [a, *(x for block in cut for x in block), b]
            parts += [(x, y) for x, y in zip(edges[::2], edges[1::2]) if x < y]
        elif sum(words[a:b]) >= least_words:
            if known is None:
                size = dict(zip(later, words))
                known = {tuple(earlier[i:j]) for i, j in least_blocks([size.get(h, 1) for h in earlier], least_words)}
            found.extend({n for i, j in least_blocks(words[a:b], least_words) if tuple(later[a + i:a + j]) in known for n in range(a + i, a + j)})
    return found


def least_runs(words: np.ndarray, first: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """least_blocks for many documents at once, whose lines begin at `first`; each block once, in order."""
    sums, document = np.r_[0, np.cumsum(words)], np.repeat(np.arange(len(first) - 1), np.diff(first))
    lines = np.arange(len(words))
    end = np.searchsorted(sums, sums[:-1] + least_words, "left")
    start = np.searchsorted(sums, sums[1:] - least_words, "right") - 1
    onward, back = end <= first[document + 1], start >= first[document]
    runs = np.unique(np.r_[np.c_[lines, end][onward], np.c_[start, lines + 1][back]], axis=0)
    return runs[:, 0], runs[:, 1]


def _document_lines(docs: DataFrame, least_words: int) -> DataFrame:
    """Hash and word count of every line with a word, and hashes of the shortest blocks; no text."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in row_pieces(batches, "text", PIECE_BYTES):
            data, offsets = text_bytes(piece.column("text"))
            words, lines = find_words(data, offsets, NOT_SPACE), find_words(data, offsets, _NOT_BREAK)
            n = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
            full = n > 0
            first, hashes, n = np.r_[0, np.cumsum(full)][lines.first], lines.hashes()[full], n[full]
            starts, ends = least_runs(n, first, least_words)
            lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(x)) for at, x in (
                (first, hashes.view(np.int64)), (first, n.astype(np.int32)),
                (np.searchsorted(starts, first), run_hashes(hashes, starts, ends).view(np.int64)))]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("version"), *lists], ["doc_id", "version", "lines", "words", "blocks"])

    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text").where("doc_id is not null")
    return docs.mapInArrow(split, "doc_id long, version long, lines array<long>, words array<int>, blocks array<long>")


def shared_blocks(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """For each document with lines to delete: doc_id, version (a hash of the
    text), `cut`, the indices of these lines among those with a word, and
    `earlier`, the documents that have them."""
    found = _document_lines(docs, least_words).distinct().checkpoint()
    lines = found.drop("blocks")
    blocks = found.select("doc_id", "version", F.explode(F.array_distinct("blocks")).alias("block"))
    first = blocks.groupBy("block").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("last")).where("earlier < last").drop("last")
    pairs = blocks.join(first, "block").where("doc_id > earlier").select("doc_id", "version", "earlier").distinct()
    pairs = (pairs.join(lines, ["doc_id", "version"])
             .join(lines.select(F.col("doc_id").alias("earlier"), F.col("lines").alias("earlier_lines")), "earlier"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                r = batch.slice(i, 1).to_pylist()[0]
                if cut := common_lines(r["lines"], r["words"], r["earlier_lines"], least_words):
                    yield pa.RecordBatch.from_arrays([pa.array([r[k]], pa.int64()) for k in ("doc_id", "version", "earlier")] + [pa.array([cut], pa.list_(pa.int32()))],
                                                     ["doc_id", "version", "earlier", "cut"])

    found = pairs.mapInArrow(compare, "doc_id long, version long, earlier long, cut array<int>")
    return found.groupBy("doc_id", "version").agg(F.array_distinct(F.flatten(F.collect_list("cut"))).alias("cut"), F.array_sort(F.collect_set("earlier")).alias("earlier"))


def dedup_lines(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """Every document without the blocks of lines that an earlier one has.

    `docs` has doc_id, by which documents are ordered, and text; text is
    replaced and n_cut (deleted lines) and `earlier` (ids of the documents that
    keep them) are added, replacing columns of those names. Blocks have at
    least `least_words` words in lines of equal bytes; lines without a word
    stay. NULL texts and rows without a doc_id are left as they are. Of equal
    texts, the one with the least doc_id stays whole; rows that repeat a
    doc_id don't count as earlier than each other.
    """
    cuts = shared_blocks(docs, least_words).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "cut", "earlier")
    rows = docs.drop("n_cut", "earlier").join(cuts, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_version")), "left")

    def delete(text: str, cut: list[int]) -> str:
        gone, n, out = set(cut), -1, []
        for line in text.split("\n"):
            full = bool(line.strip(" \t\n\v\f\r"))
            n += full
            if not (full and n in gone):
                out.append(line)
        return "\n".join(out)

    kept = [f for f in docs.schema if f.name not in ("n_cut", "earlier")]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_pieces(batches, "text", 4 * PIECE_BYTES):
            texts, cuts_ = batch.column("text").to_pylist(), batch.column("cut").to_pylist()
            new = pa.array([delete(t, c) if c else t for t, c in zip(texts, cuts_)], pa.string())
            columns = {f.name: batch.column(f.name) for f in kept} | {"text": new, "n_cut": pa.array([len(c or ()) for c in cuts_], pa.int64()),
                                                                      "earlier": batch.column("earlier")}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    schema = docs.select(*(f.name for f in kept)).withColumns({"n_cut": F.lit(None).cast("long"), "earlier": F.lit(None).cast("array<long>")}).schema
    return rows.select(*(f.name for f in kept), "cut", "earlier").mapInArrow(apply, schema)
