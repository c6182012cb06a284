"""Removing long passages that an earlier document already has.

Texts are recompressed: runs of an equal word get one symbol, then each round
names pairs of neighbouring symbols. A name depends only on
what it stands for, so equal passages get equal symbols everywhere, except at
their edges. How far a symbol depends on the words around it is known, so a
window of words can only repeat if every symbol that depends on it alone occurs
in another text. Few windows are left by that; they are compared by hashes of
128 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.llm.texts import NOT_SPACE, Words, find_words, mix, row_pieces, text_bytes, windows
from offerscope.session import fresh_dir

PIECE_BYTES = 1 << 20
#: Keys with more than this share of all rows are looked up in a broadcast table, which so has fewer rows than its inverse.
OFTEN = 1 / 2000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ID = ["doc_id", "version"]


@dataclass
class Symbols:
    """Symbols of several texts in order: name, text, and the words, from `low`
    to before `high`, that decide that the symbol stands there. Bounds outside
    of the text say that its edge decides, too."""

    name: np.ndarray
    text: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def sides(self, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What decides about each symbol's left and right neighbour."""
        low, high = edges[self.text] - 1, edges[self.text + 1] + 1
        same = self.text[1:] == self.text[:-1]
        low[1:][same], high[:-1][same] = self.low[:-1][same], self.high[1:][same]
        return low, high


def _name_runs(s: Symbols, edges: np.ndarray) -> Symbols:
    """One symbol for each longest run of equal ones."""
    first = np.flatnonzero(np.r_[True, (s.name[1:] != s.name[:-1]) | (s.text[1:] != s.text[:-1])])
    length = np.diff(np.r_[first, len(s.name)])
    low, high = s.sides(edges)
    name = np.where(length > 1, mix(s.name[first] * _ODD + length.astype(np.uint64)), s.name[first])
    return Symbols(name, s.text[first], np.minimum(low[first], s.low[first]), np.maximum(high[first + length - 1], s.high[first + length - 1]))


def _name_pairs(s: Symbols, edges: np.ndarray, nth: int) -> Symbols:
    """One symbol for each pair of a left and a right one; names decide which are left."""
    right = mix(s.name + np.uint64(nth)) & np.uint64(1) == 1
    low, high = s.sides(edges)
    pair = np.flatnonzero((s.text[1:] == s.text[:-1]) & ~right[:-1] & right[1:])
    # A symbol that stays alone depends on the neighbour that it might have joined.
    name, low, high = s.name.copy(), np.where(right, np.minimum(low, s.low), s.low), np.where(right, s.high, np.maximum(high, s.high))
    name[pair] = mix(s.name[pair] * _ODD + mix(s.name[pair + 1]))
    low[pair], high[pair] = np.minimum(s.low[pair], s.low[pair + 1]), np.maximum(s.high[pair], s.high[pair + 1])
    keep = np.ones(len(name), bool)
    keep[pair + 1] = False
    return Symbols(name[keep], s.text[keep], low[keep], high[keep])


def recompress(words: Words, hashes: np.ndarray, rounds: int) -> Symbols:
    """The texts' symbols after some rounds; each leaves about three quarters.

    Runs are named once, of words. Later runs are rare, and each naming of
    them makes symbols depend on more words around them.
    """
    at = np.arange(len(hashes))
    s = Symbols(hashes, np.repeat(np.arange(len(words.first) - 1), words.counts()), at, at + 1)
    if len(hashes):
        s = _name_runs(s, words.first)
        for nth in range(rounds):
            s = _name_pairs(s, words.first, nth)
    return s


def _lists(values: np.ndarray, text: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    """A list of values for each of n texts; `text` rises."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()), pa.array(values, kind))


def _shared(rows: DataFrame, key: list[str], holder: str) -> DataFrame:
    """The rows whose key has several holders, with `first`, the key's least holder.

    `rows` is a stored table. Very common keys are joined apart, so that their
    rows stay where they are.
    """
    most = rows.count() * OFTEN
    held = rows.groupBy(*key).agg(F.min(holder).alias("first"), F.max(holder).alias("last"), F.count("*").alias("n")).where("first < last")
    often = F.broadcast(held.where(F.col("n") > most).select(*key, "first"))
    seldom = held.where(F.col("n") <= most).select(*key, "first")
    return rows.join(often, key).unionByName(rows.join(often, key, "left_anti").join(seldom, key))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _versions(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text").where("doc_id is not null and text is not null")


def repeated_windows(docs: DataFrame, least_words: int = 50, rounds: int = 7) -> DataFrame:
    """Where windows of `least_words` words are that also start in an earlier document.

    Returns doc_id, version (a hash of the text) and `passages`, the places of
    the first and after the last word of each stretch covered by such windows,
    for the first document of each text; of an equal later one every window
    repeats. It is a stored table, small beside the texts.
    """
    texts = _versions(docs)
    # A second hash, of other seed, tells texts apart whose versions are equal.
    originals = texts.groupBy("version", F.xxhash64(F.lit(0), "text")).agg(F.min("doc_id").alias("doc_id")).select(*_ID)

    def name_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in row_pieces(batches, "text", PIECE_BYTES):
            words = find_words(*text_bytes(piece.column("text")), NOT_SPACE)
            s = recompress(words, words.hashes(), rounds)
            nth = np.arange(len(s.name)) - np.searchsorted(s.text, s.text)
            fits = np.flatnonzero((s.high - s.low <= least_words) & (s.low >= words.first[s.text]) & (s.high <= words.first[s.text + 1]))
            version = piece.column("version").take(pa.array(s.text[fits]))
            yield pa.RecordBatch.from_arrays([version, pa.array(s.name[fits].view(np.int64)), pa.array(nth[fits], pa.int32())], ["version", "name", "nth"])

    symbols = _stored(texts.select("version", "text").mapInArrow(name_symbols, "version long, name long, nth int"), "passage-symbols")
    # Equal texts count as one holder, or all symbols of copied texts would be shared.
    known = _shared(symbols, ["name"], "version").groupBy("version").agg(F.collect_set("nth").alias("known"))
    left = texts.join(originals.join(known, "version", "left"), _ID)

    def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in row_pieces(batches, "text", PIECE_BYTES):
            words = find_words(*text_bytes(piece.column("text")), NOT_SPACE)
            hashes = words.hashes()
            s = recompress(words, hashes, rounds)
            column = piece.column("known")
            known_at = np.searchsorted(s.text, np.repeat(np.arange(piece.num_rows), column.value_lengths().fill_null(0))) + column.flatten().to_numpy(zero_copy_only=False)
            own = s.high - s.low <= least_words
            own[known_at.astype(np.int64)] = False
            # No window from high - least_words to low can repeat, as it holds a symbol that no other text has.
            change = np.zeros(len(hashes) + 2, np.int64)
            np.add.at(change, np.maximum(s.high[own] - least_words, 0), 1)
            np.add.at(change, np.maximum(s.low[own], -1) + 1, -1)
            key, start = windows(hashes, words.first, least_words)
            is_open = np.cumsum(change)[start] == 0
            check = windows(mix(hashes ^ _ODD), words.first, least_words)[0][is_open]
            key, start = key[is_open], start[is_open]
            text = np.searchsorted(words.first, start, "right") - 1
            ids = [piece.column(c).take(pa.array(text)) for c in _ID]
            yield pa.RecordBatch.from_arrays([*ids, pa.array(key.view(np.int64)), pa.array(check.view(np.int64)), pa.array(start - words.first[text], pa.int32())],
                                             [*_ID, "key", "check", "start"])

    found = _stored(left.mapInArrow(open_windows, "doc_id long, version long, key long, check long, start int"), "passage-windows")
    repeats = _shared(found, ["key", "check"], "doc_id").where("first < doc_id").groupBy(*_ID).agg(F.sort_array(F.collect_set("start")).alias("starts"))

    def join_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, count = batch.column("starts").flatten().to_numpy(zero_copy_only=False), batch.column("starts").value_lengths().to_numpy(zero_copy_only=False)
            of = np.repeat(np.arange(len(count)), count)
            new = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (start[1:] > start[:-1] + least_words)][:len(of)])
            bounds = np.c_[start[new], start[np.r_[new[1:], len(of)] - 1] + least_words].ravel()
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in _ID), _lists(bounds, np.repeat(of[new], 2), len(count), pa.int32())], [*_ID, "passages"])

    passages = repeats.mapInArrow(join_windows, "doc_id long, version long, passages array<int>")
    return _stored(originals.join(passages, _ID, "left").select(*_ID, F.coalesce("passages", F.array().cast("array<int>")).alias("passages")), "passages")


def dedup_passages(docs: DataFrame, least_words: int = 50, rounds: int = 7) -> DataFrame:
    """Every document without the passages that an earlier one has.

    `docs` has doc_id, by which documents are ordered, and text. Words are
    longest runs without ASCII white space. Of every window of `least_words`
    words that also starts in a document with a smaller doc_id, all words go;
    windows are judged on the given texts, not on what is left of them. text is
    replaced, and n_words (before) and n_removed are added, replacing columns
    of those names; other columns stay. White space before a removed passage
    stays. NULL texts stay NULL and have no words; rows without a doc_id are
    left as they are; rows that repeat a doc_id don't count as earlier than
    each other. `rounds` changes the work, not the result.
    """
    if least_words < 1:
        raise ValueError("least_words must be 1 or more")
    kept = [f.name for f in docs.schema if f.name not in ("n_words", "n_removed")]
    found = repeated_windows(docs.select("doc_id", "text"), least_words, rounds).select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("passages").alias("_passages"))
    rows = docs.select(*kept).join(found, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_version")), "left")
    rows = rows.withColumn("_copy", F.col("_passages").isNull() & F.col("doc_id").isNotNull()).drop("_id", "_version")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in row_pieces(batches, "text", PIECE_BYTES):
            data, offsets = text_bytes(piece.column("text"))
            words = find_words(data, offsets, NOT_SPACE)
            n, count = words.counts(), piece.column("_passages").value_lengths().fill_null(0)
            bounds = piece.column("_passages").flatten().to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], count)
            copy = np.flatnonzero(piece.column("_copy").to_numpy(zero_copy_only=False) & (n >= least_words))
            change = np.zeros(len(words.starts) + 1, np.int64)
            for begin, end in ((bounds[::2], bounds[1::2]), (words.first[copy], words.first[copy + 1])):
                np.add.at(change, begin.astype(np.int64), 1)
                np.add.at(change, end.astype(np.int64), -1)
            gone = np.cumsum(change)[:-1] > 0
            # A removed word takes the white space after it along, but for the text's last one.
            to = np.r_[words.starts[1:], 0][:len(gone)]
            last = words.first[1:][n > 0] - 1
            to[last] = words.ends[last]
            change = np.zeros(len(data) + 1, np.int8)
            np.add.at(change, words.starts[gone], 1)
            np.add.at(change, to[gone], -1)
            keep = np.cumsum(change[:-1], dtype=np.int8) == 0
            ends = np.r_[0, np.cumsum(keep)][offsets]
            text = pa.LargeStringArray.from_buffers(piece.num_rows, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[keep])).cast(pa.string())
            text = pa.compute.if_else(piece.column("text").is_valid(), text, None)
            removed = np.r_[0, np.cumsum(gone)][words.first]
            columns = {c: piece.column(c) for c in kept} | {"text": text, "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(np.diff(removed), pa.int64())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    schema = docs.select(*kept).withColumns({"n_words": F.lit(None).cast("long"), "n_removed": F.lit(None).cast("long")}).schema
    return rows.mapInArrow(cut, schema)
