"""Aligning the tokens that two tokenizers cut the same texts into.

Where tokens of both end at the same byte, a text is cut into groups; a group
links each of its first tokens with each of its second ones. Mostly one token
meets one of the same bytes, and a table made beforehand names that one for
every id. Documents with such links are counted in vectors as long as the
vocabulary. Only other pairs of ids are grouped by a shuffle.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.llm.texts import row_pieces
from offerscope.session import fresh_dir

PIECE_BYTES = 1 << 20
#: How a byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pairs in more than this share of all documents' pairs are looked up in each task; there are fewer of them than its inverse.
OFTEN = 1 / (1 << 18)
#: Groups that would link more tokens than this are counted by distinct ids.
LARGE = 4096
_SCHEMA = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "same array<int>, same_times array<int>, pairs array<long>, times array<int>")


@dataclass(frozen=True)
class Tokenizers:
    """The contents of a rank file of a byte-level vocabulary (A) and of a
    sentencepiece model (B); tasks need no files."""

    ranks: bytes
    model: bytes

    @staticmethod
    def read(ranks_path: str, model_path: str) -> Tokenizers:
        with open(ranks_path, "rb") as a, open(model_path, "rb") as b:
            return Tokenizers(a.read(), b.read())


class Aligner:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, files: Tokenizers):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, files.ranks.splitlines())}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=files.model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.a_bytes[rank] = token
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        # Of tokens with the same bytes the first non-byte piece counts; links with others are pairs like any.
        by_bytes = {t: i for i, t in reversed(list(enumerate(self.b_bytes))) if not self.b.is_control(i) and not self.b.is_unknown(i)}
        by_bytes |= {t: i for i, t in reversed(list(enumerate(self.b_bytes))) if not (self.b.is_control(i) or self.b.is_unknown(i) or self.b.is_byte(i))}
        self.same = np.array([by_bytes.get(t, -1) for t in self.a_bytes])
        self.a_size, self.b_size = (np.array([len(t) for t in ts]) for ts in (self.a_bytes, self.b_bytes))
        self.width = len(self.b_bytes)

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text after a space; none for NULL, the empty text, and texts that the ids don't give back."""
        a, b = [], []
        for text, ids_b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            whole = b" " + (text or "").encode()
            ids_a = self.a.encode_ordinary(" " + text) if text else []
            same = b"".join([self.a_bytes[i] for i in ids_a]) == whole == b"".join([self.b_bytes[i] for i in ids_b])
            a.append(ids_a if same else [])
            b.append(ids_b if same else [])
        return a, b


@functools.lru_cache(maxsize=1)
def _aligner(files: Tokenizers) -> Aligner:
    return Aligner(files)


def _digits(n: int) -> np.ndarray:
    """For each id below n: its decimal digits, right-aligned, zeros before them."""
    width = len(str(n))
    return np.array([list(str(i).rjust(width, "\0").encode()) for i in range(n)], np.uint8)


@dataclass
class Groups:
    """Groups of tokens of several texts, in order: how many tokens of each kind, and each text's first group."""

    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    first: np.ndarray


def group_tokens(aligner: Aligner, a: list[list[int]], b: list[list[int]]) -> Groups:
    """Cut both sequences of each text wherever tokens of both end."""
    ids_a, ids_b = (np.fromiter((i for ids in x for i in ids), np.int64) for x in (a, b))
    # Both sequences of a text have the same bytes, so places agree over all texts.
    end_a, end_b = np.cumsum(aligner.a_size[ids_a]), np.cumsum(aligner.b_size[ids_b])
    ends = np.intersect1d(end_a, end_b, assume_unique=True)
    n_a, n_b = (np.diff(np.searchsorted(e, ends, "right"), prepend=0) for e in (end_a, end_b))
    text_ends = np.r_[0, end_a][np.cumsum([0, *map(len, a)])]
    return Groups(ids_a, ids_b, n_a, n_b, np.searchsorted(ends, text_ends, "right"))


def group_text(g: Groups) -> list[bytes]:
    """For each text its groups as `a1,a2|b1;a3|b2,b3`, in decimal ids."""
    last_a, last_b = np.cumsum(g.n_a), np.cumsum(g.n_b)
    # In the text, the tokens of b of all earlier groups come before a token of a, and so on.
    place_a = np.arange(len(g.a)) + np.repeat(last_b - g.n_b, g.n_a)
    place_b = np.arange(len(g.b)) + np.repeat(last_a, g.n_b)
    digits = _id_digits()
    chars = np.empty((len(g.a) + len(g.b), digits.shape[1] + 1), np.uint8)
    chars[place_a, :-1], chars[place_b, :-1], chars[:, -1] = digits[g.a], digits[g.b], ord(",")
    chars[place_a[last_a - 1], -1], chars[place_b[last_b - 1], -1] = ord("|"), ord(";")
    shown = chars != 0
    bounds = np.r_[0, np.cumsum(shown.sum(1))][np.r_[0, last_a + last_b][g.first]]
    flat = chars[shown].tobytes()
    return [flat[i:max(i, j - 1)] for i, j in zip(bounds[:-1], bounds[1:])]


@functools.lru_cache(maxsize=1)
def _id_digits() -> np.ndarray:
    return _digits(1 << 17)


def links(g: Groups, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct linked ids of each text, as (text, a * width + b, times), sorted."""
    text = np.repeat(np.arange(len(g.first) - 1), np.diff(g.first))
    start_a, start_b, size = np.cumsum(g.n_a) - g.n_a, np.cumsum(g.n_b) - g.n_b, g.n_a * g.n_b
    small = np.flatnonzero(size <= LARGE)
    of = np.repeat(small, size[small])
    nth = np.arange(len(of)) - np.repeat(np.cumsum(size[small]) - size[small], size[small])
    pair = g.a[start_a[of] + nth // g.n_b[of]] * width + g.b[start_b[of] + nth % g.n_b[of]]
    key, times = np.unique(text[of] * (1 << 40) + pair, return_counts=True)
    more = [(key, times)]
    for i in np.flatnonzero(size > LARGE):
        (a, k), (b, n) = (np.unique(x[s:s + m], return_counts=True) for x, s, m in ((g.a, start_a[i], g.n_a[i]), (g.b, start_b[i], g.n_b[i])))
        more.append((text[i] * (1 << 40) + np.add.outer(a * width, b).ravel(), np.multiply.outer(k, n).ravel()))
    if len(more) > 1:
        all_times = np.concatenate([t for _, t in more])
        key, back = np.unique(np.concatenate([k for k, _ in more]), return_inverse=True)
        times = np.zeros(len(key), np.int64)
        np.add.at(times, back, all_times)
    return key >> 40, key & ((1 << 40) - 1), times


def _lists(text: np.ndarray, values: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()), pa.array(values, kind))


def _document_links(docs: DataFrame, files: Tokenizers) -> DataFrame:
    """A row per document with its groups' digest and its distinct links, as a stored table."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(files)
        for piece in row_pieces(batches, "text", PIECE_BYTES):
            g = group_tokens(aligner, *(ids := aligner.encode(piece.column("text").to_pylist())))
            n = piece.num_rows
            text, pair, times = links(g, aligner.width)
            same = aligner.same[pair // aligner.width] == pair % aligner.width
            n_links = np.bincount(text, times, n)
            sha = [hashlib.sha256(t).hexdigest() if t else "" for t in group_text(g)]
            counts = [[len(x) for x in ids[0]], [len(x) for x in ids[1]], np.diff(g.first), n_links.astype(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), piece.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(sha, pa.string()),
                 _lists(text[same], pair[same] // aligner.width, n, pa.int32()), _lists(text[same], times[same], n, pa.int32()),
                 _lists(text[~same], pair[~same], n, pa.int64()), _lists(text[~same], times[~same], n, pa.int32())],
                [c.split()[0] for c in _SCHEMA.split(", ")])

    path = fresh_dir(docs.sparkSession, "token-links")
    # The number tells rows apart that repeat a doc_id. It is fixed once the table is written.
    (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(align, _SCHEMA).write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def _count_same(found: DataFrame, n_ids: int) -> np.ndarray:
    """For each id of A, the documents that link it with the token of the same bytes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(n_ids, np.int64)
        for batch in batches:
            n += np.bincount(batch.column("same").flatten().to_numpy(zero_copy_only=False), minlength=n_ids)
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(n[at], pa.int64())], ["a", "n"])

    total = found.select("same").mapInArrow(count, "a int, n long").groupBy("a").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(n_ids, np.int64)
    out[total["a"].to_numpy()] = total["n"].to_numpy()
    return out


def align_tokens(docs: DataFrame, files: Tokenizers) -> tuple[DataFrame, DataFrame]:
    """How the tokens of two tokenizers match, for each document and for each pair of ids.

    Reads doc_id and text; other columns play no part. Each text is encoded
    after a space, without special tokens. The first table has per document:
    doc_id, n_a and n_b (tokens), n_groups, n_links (linked pairs of tokens),
    n_best (links whose pair is one of its A id's most common), count_sum (over
    the links, in how many documents their pair is linked) and groups_sha256, a
    digest of :func:`group_text`. Texts that are NULL, empty or not given back
    by their tokens have zeros and an empty digest. The second table has the
    documents `n` that link `a` with `b`, for every pair that any links.
    """
    spark = docs.sparkSession
    aligner = _aligner(files)
    width, n_ids, same = aligner.width, len(aligner.a_bytes), aligner.same
    found = _document_links(docs, files)
    same_count = _count_same(found, n_ids)
    path = fresh_dir(spark, "token-pairs")
    found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")).write.parquet(path)
    pairs = spark.read.parquet(path)
    # As long as the vocabulary: the count of each id's most common pair.
    best = same_count.copy()
    top = pairs.groupBy(F.expr(f"int(pair div {width})").alias("a")).agg(F.max("n").alias("n")).toArrow()
    best[top["a"].to_numpy()] = np.maximum(best[top["a"].to_numpy()], top["n"].to_numpy())
    most = (pairs.agg(F.sum("n")).first()[0] or 0) * OFTEN
    often = pairs.where(F.col("n") > most).orderBy("pair").toArrow()
    often_pair, often_n = (np.r_[often[c].to_numpy(), -1].astype(np.int64) for c in ("pair", "n"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            flat = {c: batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("same", "same_times", "pairs", "times")}
            text, text_of_same = (np.repeat(np.arange(n), batch.column(c).value_lengths()) for c in ("pairs", "same"))
            at = np.searchsorted(often_pair[:-1], flat["pairs"])
            known = often_pair[at] == flat["pairs"]
            a = np.r_[flat["same"], flat["pairs"][known] // width]
            count = np.r_[same_count[flat["same"]], often_n[at[known]]]
            times, doc = np.r_[flat["same_times"], flat["times"][known]], np.r_[text_of_same, text[known]]
            n_best, count_sum = np.zeros(n, np.int64), np.zeros(n, np.int64)
            np.add.at(n_best, doc, times * (count == best[a]))
            np.add.at(count_sum, doc, times * count)
            rest = ~known
            is_best = best[flat["pairs"][rest] // width]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(n_best), pa.array(count_sum), _lists(text[rest], flat["pairs"][rest], n, pa.int64()),
                 _lists(text[rest], flat["times"][rest], n, pa.int64()), _lists(text[rest], is_best, n, pa.int64())],
                ["row", "n_best", "count_sum", "pairs", "times", "best"])

    path = fresh_dir(spark, "token-counts")
    (found.select("row", "same", "same_times", "pairs", "times")
     .mapInArrow(look_up, "row long, n_best long, count_sum long, pairs array<long>, times array<long>, best array<long>").write.parquet(path))
    known = spark.read.parquet(path)
    rare = known.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), "times", "best"))).join(pairs.where(F.col("n") <= most), "pair")
    sums = known.select("row", "n_best", "count_sum").unionByName(
        rare.select("row", F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum")))
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    documents = found.drop("same", "same_times", "pairs", "times").join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    a = np.flatnonzero(same_count)
    same_pairs = spark.createDataFrame(pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(same[a], pa.int64()), "n": pa.array(same_count[a], pa.int64())}))
    return documents, pairs.select(F.expr(f"pair div {width}").alias("a"), (F.col("pair") % width).alias("b"), "n").unionByName(same_pairs)
