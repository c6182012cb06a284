"""Document quality from line labels: a linear-chain conditional random field.

Each line is content or boilerplate. The field scores a line by its make-up
and by its neighbours' labels; Viterbi decoding finds the best labelling of a
whole document, and the share of its words in content lines decides whether
it is kept. Fixed rules on length and repetition come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerscope.llm.texts import NOT_SPACE, find_words, mix, row_pieces, text_bytes, windows

PIECE_BYTES = 1 << 20
NOT_BREAK = np.arange(256) != ord("\n")
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Byte classes whose shares describe a line.
_CLASSES = [SYMBOLS, np.isin(np.arange(256), list(range(0x41, 0x5B))), np.isin(np.arange(256), list(range(0x30, 0x3A))),
            np.isin(np.arange(256), list(b"!?")), np.isin(np.arange(256), list(b".,;:")),
            np.isin(np.arange(256), list(b"|/\\_={}[]"))]
_CODE_POINT = (np.arange(256) & 0xC0) != 0x80
FEATURES = len(_CLASSES) + 6
#: Weight of good documents in the fit: losing one is worse than keeping a bad one.
GOOD_WEIGHT = 0.9
MEASURES = [T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]


@dataclass
class LineField:
    """Weights for content against boilerplate, and for each pair of neighbours."""

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, lines: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best labels (True: content) of several documents' lines."""
        scores, ((bb, bc), (cb, cc)) = (lines @ self.weights).tolist(), self.moves.tolist()
        labels = np.zeros(len(scores), bool)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            boiler = content = 0.0
            came = []
            for i in range(a, b):
                to_b, to_c = boiler + bb >= content + cb, content + cc >= boiler + bc
                came.append((to_b, to_c))
                boiler, content = (boiler + bb if to_b else content + cb), (content + cc if to_c else boiler + bc) + scores[i]
            label = content >= boiler
            for i in range(b - 1, a - 1, -1):
                labels[i] = label
                to_b, to_c = came[i - a]
                label = to_c if label else not to_b
        return labels


#: Without labelled documents every line is content and only the rules decide.
ALL_CONTENT = LineField(np.eye(1, FEATURES)[0], np.zeros((2, 2)))


def measure(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Per text the columns of MEASURES; features and word counts of all lines
    that have a word, and the index of each text's first such line."""
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets, NOT_SPACE)
    lines = find_words(data, offsets, NOT_BREAK)
    ends, starts = np.searchsorted(words.starts, lines.ends), np.searchsorted(words.starts, lines.starts)
    full = ends > starts
    first = np.r_[0, np.cumsum(full)][lines.first]
    n_lines, n_words = np.diff(first), words.counts()
    doc_of_line = np.repeat(np.arange(len(n_lines)), n_lines)
    salt = mix(np.arange(len(n_words), dtype=np.uint64) + np.uint64(1))
    # A line is a repeat unless it is the first of its text with its bytes.
    seen = np.unique(lines.hashes()[full] ^ salt[doc_of_line], return_index=True)[1]
    repeat_line = np.ones(len(doc_of_line), bool)
    repeat_line[seen] = False
    keys, at = windows(words.hashes(), words.first, 3)
    keys ^= salt[np.searchsorted(words.first, at, "right") - 1] if len(at) else keys
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice = at[np.union1d(order[1:][same], order[:-1][same])]
    repeated = np.zeros(len(words.starts), bool)
    for i in range(3):
        repeated[twice + i] = True
    per = lambda values, cuts: np.diff(np.r_[0, np.cumsum(values)][cuts])
    columns = [n_words, per(_CODE_POINT[data] & NOT_SPACE[data], offsets), per(SYMBOLS[data], offsets),
               per(repeat_line, first), per(repeated, words.first)]

    begin, end, words_in = lines.starts[full], lines.ends[full], (ends - starts)[full]
    within = lambda values: np.r_[0, np.cumsum(values)][end] - np.r_[0, np.cumsum(values)][begin]
    size = np.maximum(end - begin, 1)
    sums = np.r_[0, np.cumsum(repeated)]
    features = np.stack([np.ones(len(size)), *(within(c[data]) / size for c in _CLASSES), np.log1p(words_in) / 5,
                         size / words_in / 10, repeat_line, (sums[ends] - sums[starts])[full] / words_in,
                         np.isin(data[end - 1], list(b".!?\"")) if len(end) else np.empty(0)], axis=1)
    return columns, features, words_in, first


def fit_line_field(docs: DataFrame, labels: DataFrame, sample: int = 2000, lines: int = 64, rounds: int = 300) -> LineField:
    """Fit the field on at most `sample` labelled documents of each quality.

    `labels` has doc_id and quality (1 good, 0 bad); a document's lines take
    its label. The sample is the first by a hash of doc_id; at most `lines`
    lines of each go into the fit. Returns ALL_CONTENT if a label is missing.
    """
    chosen = [labels.where(F.col("quality") == q).groupBy("doc_id").agg(F.lit(q).cast("long").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for q in (0, 1)]
    chosen = chosen[0].unionByName(chosen[1])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in row_pieces(batches, "text", PIECE_BYTES):
            _, features, _, first = measure(piece.column("text"))
            # Big-endian bytes of numbers that are not negative sort like the numbers.
            rows = [features[a : min(b, a + lines)].astype(">f8").tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([piece.column("quality"), pa.array(rows, pa.binary())], ["quality", "lines"])

    rows = (docs.join(F.broadcast(chosen), "doc_id").select("text", chosen["quality"])
            .mapInArrow(describe, "quality long, lines binary").where("length(lines) > 0").collect())
    rows.sort()
    if len({r.quality for r in rows}) < 2:
        return ALL_CONTENT
    return _fit([np.frombuffer(r.lines, ">f8").reshape(-1, FEATURES) for r in rows], np.array([r.quality for r in rows]), rounds)


def _fit(docs: list[np.ndarray], labels: np.ndarray, rounds: int) -> LineField:
    """Maximise the labels' conditional likelihood; good documents weigh GOOD_WEIGHT in all."""
    longest = max(map(len, docs))
    x = np.zeros((longest, len(docs), FEATURES))
    for i, d in enumerate(docs):
        x[: len(d), i] = d
    there = np.arange(longest)[:, None] < np.array([len(d) for d in docs])
    share = np.where(labels == 1, GOOD_WEIGHT / (labels == 1).sum(), (1 - GOOD_WEIGHT) / (labels == 0).sum())
    weights, moves = np.zeros(FEATURES), np.zeros((2, 2))
    momentum = [np.zeros(FEATURES), np.zeros((2, 2)), np.zeros(FEATURES), np.zeros((2, 2))]
    for step in range(1, rounds + 1):
        score = np.stack([np.zeros(x.shape[:2]), x @ weights], axis=2)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, longest):
            new = np.logaddexp(ahead[t - 1][:, :1] + moves[0], ahead[t - 1][:, 1:] + moves[1]) + score[t]
            ahead[t] = np.where(there[t][:, None], new, ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            later = behind[t + 1] + score[t + 1]
            new = np.logaddexp(later[:, :1] + moves[:, 0], later[:, 1:] + moves[:, 1])
            behind[t] = np.where(there[t + 1][:, None], new, 0)
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        content = np.where(there, np.exp(ahead[:, :, 1] + behind[:, :, 1] - total), 0)
        slope = np.einsum("td,tdf->f", (there * labels - content) * share, x) - 1e-4 * weights
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (behind + score)[1:, :, None, :] - total[:, None, None])
        pairs = np.einsum("td,tdij->ij", there[1:] * share, pairs) if longest > 1 else np.zeros((2, 2))
        steady = (there[1:] * share).sum(axis=0)
        truth = np.diag([steady[labels == 0].sum(), steady[labels == 1].sum()])
        for k, (value, g) in enumerate(((weights, slope), (moves, truth - pairs - 0.1 * moves))):
            momentum[k] = 0.9 * momentum[k] + 0.1 * g
            momentum[k + 2] = 0.99 * momentum[k + 2] + 0.01 * g * g
            value += 0.1 * momentum[k] / (1 - 0.9**step) / (np.sqrt(momentum[k + 2] / (1 - 0.99**step)) + 1e-8)
    return LineField(weights, moves)


def judge_lines(docs: DataFrame, field: LineField, keep: list[str] | None = None, least_content: float = 0.5) -> DataFrame:
    """Measure and judge every document by its whole `text`.

    Adds to the columns in `keep` (default: all): n_words, word_chars,
    n_symbols, n_dup_lines (lines equal to an earlier one), n_repeat_words
    (words in three-word windows found twice or more), content_share (of the
    words, by line label), base_failed (under 50 words, or over half of them
    repeated) and kept. Columns of those names are replaced. A text that is
    NULL or has no words fails. Repeated rows are judged alike.
    """
    more = [*MEASURES, T.StructField("content_share", T.DoubleType())]
    added = {f.name for f in more} | {"base_failed", "kept"}
    kept = [f for f in docs.schema if f.name not in added and (keep is None or f.name in keep)]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in row_pieces(batches, "text", PIECE_BYTES):
            columns, features, words_in, first = measure(piece.column("text"))
            content = np.r_[0, np.cumsum(words_in * field.decode(features, first))]
            share = (content[first[1:]] - content[first[:-1]]) / np.maximum(columns[0], 1)
            yield pa.RecordBatch.from_arrays(
                [piece.column(f.name) for f in kept] + [pa.array(c, pa.int64()) for c in columns] + [pa.array(share, pa.float64())],
                [f.name for f in [*kept, *more]])

    wanted = list(dict.fromkeys([*(f.name for f in kept), "text"]))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (docs.select(*wanted).mapInArrow(judge, T.StructType([*kept, *more])).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("content_share") >= least_content)))
