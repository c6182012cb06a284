"""Near-duplicate documents by weighted similarity of five-word shingles.

A shingle weighs its count in the text times its inverse document frequency.
Improved consistent weighted sampling (Ioffe) draws a signature in which two
documents agree in each place with a probability equal to their weighted
Jaccard similarity. Documents with an equal band of places meet in a bucket;
each is compared with a few of the bucket's members, first by signature, then
by exact similarity. Linked documents form a class. Where a large bucket still
holds several classes, a join on the rarest shingles finds every pair left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerscope.llm.bloom import filter_row, might_contain
from offerscope.llm.components import connected_components
from offerscope.llm.texts import ALPHANUMERIC, LOWER, find_words, mix, row_pieces, text_bytes, windows

WORDS = 5
SIMILAR = 0.8
BANDS, BAND_ROWS = 12, 3
PLACES = BANDS * BAND_ROWS
LONGS = -(-PLACES // 8)
PIECE_BYTES = 1 << 20
#: Counters for document frequencies: rows of counters, and bits of their width.
SKETCH_ROWS, SKETCH_BITS = 2, 17
#: Shingles in a smaller share of the documents all weigh as if in this one.
RARE = 0.01
#: Of PLACES, those that must agree before two texts are compared. At a
#: similarity of 0.8, fewer do in 1 of 50,000 cases.
LEAST_AGREEING = PLACES // 2
#: From here on partners are equally promising, so that a large group picks the same ones.
SURE = PLACES * 5 // 6
#: About so many members of a bucket meet all others in the first round, which
#: links nearly all. In a bucket of up to HUBS, all meet in the second.
FIRST_HUBS, HUBS = 4, 16
#: Central texts of a large bucket that its members are compared with.
CENTRES = 4
#: Most promising partners whose texts are compared in the first round; later, all are.
FIRST_COMPARED = 2


@dataclass
class Shingles:
    """Distinct shingles of several texts with their counts; `first` has each
    text's first one. `keys` are hashes of the texts' words."""

    hashes: np.ndarray
    counts: np.ndarray
    first: np.ndarray
    keys: np.ndarray


def shingle(texts: pa.Array) -> Shingles:
    """A text of under five words is one shingle; all texts without words are alike."""
    data, offsets = text_bytes(texts)
    words = find_words(LOWER[data], offsets, ALPHANUMERIC)
    n = words.counts()
    place = np.arange(len(words.starts), dtype=np.uint64) - np.repeat(words.first[:-1], n).astype(np.uint64)
    hashes = words.hashes()
    sums = np.r_[np.uint64(0), np.cumsum(mix(hashes + mix(place + np.uint64(1))))]
    keys = mix(np.diff(sums[words.first]) + n.astype(np.uint64))
    grams, at = windows(hashes, words.first, WORDS)
    cuts = np.searchsorted(at, words.first)
    found = [np.unique(grams[a:b], return_counts=True) if b > a else (keys[i : i + 1], np.ones(1, np.int64))
             for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
    first = np.r_[0, np.cumsum([len(h) for h, _ in found])].astype(np.int64)
    return Shingles(np.concatenate([h for h, _ in found]), np.concatenate([c for _, c in found]), first, keys)


def _counters(hashes: np.ndarray) -> list[np.ndarray]:
    mask = np.uint64((1 << SKETCH_BITS) - 1)
    return [((hashes >> np.uint64(20 * i)) & mask).astype(np.int64) + (i << SKETCH_BITS) for i in range(SKETCH_ROWS)]


class Frequencies:
    """Weights of shingles by their document frequency."""

    def __init__(self, documents: int, counts: dict[int, int]) -> None:
        self.floor = max(1.0, documents * RARE)
        self.documents = documents
        self.counts = np.zeros(SKETCH_ROWS << SKETCH_BITS, np.int64)
        self.counts[list(counts.keys())] = list(counts.values())

    def weights(self, s: Shingles) -> np.ndarray:
        frequency = np.minimum.reduce([self.counts[i] for i in _counters(s.hashes)])
        return (s.counts * np.log1p(self.documents / np.maximum(frequency, self.floor))).astype(np.float32)


def document_frequencies(docs: DataFrame, text: str = "text") -> Frequencies:
    """Count every shingle of every document in a sketch of fixed size.

    Other shingles in the same counters can only raise a count; the lesser of
    the rows is taken. Counters below the share RARE make no difference and
    stay on the executors.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SKETCH_ROWS << SKETCH_BITS) + 1, np.int64)
        for piece in row_pieces(batches, text, PIECE_BYTES):
            total[-1] += piece.num_rows
            for at in _counters(shingle(piece.column(text)).hashes):
                total[: -1] += np.bincount(at, minlength=len(total) - 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at], pa.int64())], ["at", "n"])

    sums = docs.select(text).mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).checkpoint()
    everything = SKETCH_ROWS << SKETCH_BITS
    documents = sums.where(F.col("at") == everything).first()
    documents = documents.n if documents else 0
    return Frequencies(documents, dict(map(tuple, sums.where((F.col("n") > documents * RARE) & (F.col("at") < everything)).collect())))


def sample(s: Shingles, weights: np.ndarray) -> np.ndarray:
    """PLACES consistent weighted samples of each text, as 32-bit numbers."""
    out = np.empty((len(s.first) - 1, PLACES), np.int32)
    starts = s.first[:-1]
    n = np.diff(s.first)
    log_weight = np.log(weights)
    part = lambda x, shift: (((x >> np.uint64(shift)) & np.uint64(0x1FFFFF)).astype(np.float32) + np.float32(0.5)) / np.float32(1 << 21)
    for k in range(PLACES):
        x = mix(s.hashes + np.uint64((2 * k + 1) * 0xD1342543DE82EF95 % (1 << 64)))
        y = x * np.uint64(0x9FB21C651E98DF25) ^ (x >> np.uint64(28))
        r, c = -np.log(part(x, 0) * part(x, 21)), -np.log(part(y, 43) * part(y, 22))
        beta = part(x, 42)
        t = np.floor(log_weight / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        least = np.flatnonzero(log_a == np.repeat(np.minimum.reduceat(log_a, starts), n))
        at = least[np.searchsorted(least, starts)]
        out[:, k] = mix(s.hashes[at] + t[at].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).astype(np.uint32).view(np.int32)
    return out


def bands(places: np.ndarray) -> np.ndarray:
    """A hash of each band of places: equal bands of two texts share a bucket."""
    parts = places.view(np.uint32).astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(BAND_ROWS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return out.view(np.int64)


def pack(places: np.ndarray) -> np.ndarray:
    """One byte of each place, eight to a long."""
    out = np.zeros((len(places), LONGS * 8), np.uint8)
    out[:, :PLACES] = places.view(np.uint32).astype(np.uint8)
    return out.view(np.int64)


def agreeing(a: str, b: str) -> Column:
    """In how many places two packed signatures agree."""
    differ = F.lit(0)
    for i in range(LONGS):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        for shift, mask in (4, 0x0F0F0F0F0F0F0F0F), (2, 0x0303030303030303), (1, 0x0101010101010101):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift)).bitwiseAND(F.lit(mask))
        differ += F.bit_count(x)
    return PLACES - differ


def signatures(docs: DataFrame, frequencies: Frequencies) -> DataFrame:
    """doc_id, `key` (a hash of the text's words), `buckets` and packed `places` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in row_pieces(batches, "text", PIECE_BYTES):
            s = shingle(piece.column("text"))
            places = sample(s, shared.value.weights(s))
            lists = [pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), pa.array(x.ravel()))
                     for x in (bands(places), pack(places))]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(s.keys.view(np.int64)), *lists],
                                             ["doc_id", "key", "buckets", "places"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, key long, buckets array<long>, places array<long>")


def similar_pairs(pairs: DataFrame, texts: DataFrame, frequencies: Frequencies) -> DataFrame:
    """class_a and class_b of those pairs (a, b) of keys whose texts are at least SIMILAR."""
    shared = pairs.sparkSession.sparkContext.broadcast(frequencies)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in row_pieces(row_pieces([batch], "text_a", PIECE_BYTES), "text_b", PIECE_BYTES):
                a, b = shingle(piece.column("text_a")), shingle(piece.column("text_b"))
                wa, wb = shared.value.weights(a), shared.value.weights(b)
                similar = []
                for i in range(piece.num_rows):
                    x, y = slice(a.first[i], a.first[i + 1]), slice(b.first[i], b.first[i + 1])
                    _, p, q = np.intersect1d(a.hashes[x], b.hashes[y], assume_unique=True, return_indices=True)
                    common = float(np.minimum(wa[x][p], wb[y][q]).sum(dtype=np.float64))
                    every = float(wa[x].sum(dtype=np.float64) + wb[y].sum(dtype=np.float64)) - common
                    similar.append(common >= (SIMILAR - 1e-6) * every)
                yield piece.select(["class_a", "class_b"]).filter(pa.array(similar))

    with_texts = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return with_texts.select("class_a", "class_b", "text_a", "text_b").mapInArrow(compare, "class_a long, class_b long")


def possible_pairs(nodes: DataFrame, texts: DataFrame, frequencies: Frequencies) -> DataFrame:
    """a, b, class_a and class_b of all pairs of `nodes` (key, class) in different classes that can be SIMILAR.

    Such texts have SIMILAR / (1 + SIMILAR) of their added weights in common.
    With all shingles in one order, that is no more than either text weighs
    from their first common shingle on, so only a text's first shingles need
    to meet. Rare ones come first, as they make few pairs; those that a single
    class has are never common to two and left out.
    """
    shared = nodes.sparkSession.sparkContext.broadcast(frequencies)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in row_pieces(batches, "text", PIECE_BYTES):
            s = shingle(piece.column("text"))
            weights = shared.value.weights(s).astype(np.float64)
            row = np.repeat(np.arange(piece.num_rows), np.diff(s.first))
            total = np.add.reduceat(weights, s.first[:-1])
            yield pa.RecordBatch.from_arrays([piece.column("key").take(pa.array(row)), piece.column("class").take(pa.array(row)), pa.array(s.hashes.view(np.int64)),
                                              pa.array(weights), pa.array(total[row])], ["key", "class", "hash", "weight", "total"])

    shingles = nodes.join(texts, "key").select("key", "class", "text").mapInArrow(weigh, "key long, class long, hash long, weight double, total double")
    common = (shingles.groupBy("hash").agg(F.count("*").alias("n"), F.min("class").alias("least"), F.max("class").alias("most"))
              .where("least < most").select("hash", "n"))
    onward = Window.partitionBy("key").orderBy(F.desc("n"), "hash").rowsBetween(Window.unboundedPreceding, 0)
    least = SIMILAR / (1 + SIMILAR) - 1e-5
    first = (shingles.join(common, "hash").withColumn("rest", F.sum("weight").over(onward))
             .where(F.col("rest") >= least * (1 + SIMILAR) * F.col("total")).select("hash", "key", "class", "rest", "total").checkpoint())
    # Many texts have no first shingles left by now, so a shingle's other texts may all be of one class.
    apart = first.groupBy("hash").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most").select("hash")
    first = first.join(apart, "hash").checkpoint()
    # Of two texts, a is the lighter one.
    a = first.where(F.col("rest") >= 2 * least * F.col("total")).toDF("hash", "a", "class_a", "rest_a", "total_a")
    b = first.toDF("hash", "b", "class_b", "rest_b", "total_b")
    return (a.join(b, "hash").where("class_a != class_b and (total_a < total_b or total_a = total_b and a < b)")
            .where(F.least("rest_a", "rest_b") >= least * (F.col("total_a") + F.col("total_b")))
            .select("a", "b", "class_a", "class_b").distinct())


def _merge(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The classes (key, class, turn) after links (class_a, class_b) between them."""
    merged = connected_components(links.toDF("a", "b"))
    return (classes.join(merged.toDF("class", "into"), "class", "left")
            .select("key", F.coalesce("into", "class").alias("class"), (F.col("turn") + 1).alias("turn")).checkpoint())


def _with_centres(placed: DataFrame) -> DataFrame:
    """Pairs a, b, class_a and class_b of large buckets' members with the texts in their centre.

    Edited copies are often alike to their original only. It has most bands in
    common with others, so its buckets are the largest. Each member is compared
    with the bucket's most central texts of CENTRES classes, so that few pairs
    are left to the exact join.
    """
    large = placed.where(F.col("size") > HUBS)
    of_class = large.groupBy("bucket", "class").agg(F.max(F.struct("central", "key")).alias("top"))
    first = Window.partitionBy("bucket").orderBy(F.desc("top"))
    centres = of_class.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= CENTRES)
    return (large.join(centres.select("bucket", F.col("top.key").alias("b"), F.col("class").alias("class_b")), "bucket")
            .where("class != class_b").select(F.col("key").alias("a"), "b", F.col("class").alias("class_a"), "class_b").distinct())


def _link_the_rest(members: DataFrame, classes: DataFrame, places: DataFrame, texts: DataFrame, frequencies: Frequencies) -> DataFrame:
    """The classes after all links between members of large buckets that hold several."""
    placed = members.where(F.col("size") > HUBS).join(classes, "key")
    mixed = placed.groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most")
    nodes = placed.join(mixed, "bucket").select("key", "class").distinct().checkpoint()
    if nodes.isEmpty():
        return classes
    pairs = possible_pairs(nodes, texts, frequencies)
    pairs = (pairs.join(places.toDF("a", "places_a"), "a").join(places.toDF("b", "places_b"), "b")
             .select("a", "b", "class_a", "class_b", agreeing("places_a", "places_b").alias("same")).checkpoint())
    # Each text's most promising partner first: that links most, and pairs within a class need no comparison.
    both = pairs.union(pairs.select("b", "a", "class_b", "class_a", "same"))
    best = both.groupBy("a", "class_a").agg(F.max(F.struct("same", "b", "class_b")).alias("best"))
    links = similar_pairs(best.select("a", "class_a", "best.b", "best.class_b"), texts, frequencies).distinct().checkpoint()
    classes = _merge(classes, links)
    of = classes.select("key", "class")
    pairs = pairs.select("a", "b").join(of.toDF("a", "class_a"), "a").join(of.toDF("b", "class_b"), "b").where("class_a != class_b")
    return _merge(classes, similar_pairs(pairs, texts, frequencies).distinct().checkpoint())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, class_id and class_size of every row of `docs` (doc_id, text).

    class_id is the least doc_id of the class; a document without a near
    duplicate has its own. Documents with the same words are in one class, and
    so are all without words, NULL included. Any chain of links makes a class.
    Rows without a doc_id join only classes with just the same words.

    First, the members of each bucket meet a few of them, so large groups make
    few pairs; then all members of small buckets meet, and those of larger ones
    meet the texts in their centre. Where one still holds several classes, every
    pair left between them is found.

    Steps of a round are checkpointed one by one. As a single query, dozens of
    stages would run side by side, and the driver program holds all their tasks.
    """
    frequencies = document_frequencies(docs)
    signed = signatures(docs, frequencies).checkpoint()
    nodes = (signed.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"), F.first("places").alias("places"))
             .checkpoint())
    members = nodes.select("key", F.posexplode("buckets").alias("order", "bucket")).withColumn("order", F.col("order") % 3)
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = members.join(shared, "bucket").withColumn("central", F.sum("size").over(Window.partitionBy("key"))).checkpoint()
    # The round is a column, as a changing constant would make Spark compile each round's code anew.
    classes = members.select("key", F.col("key").alias("class"), F.lit(0).alias("turn")).distinct().checkpoint()
    texts = _texts(docs, nodes.join(classes.select("key"), "key").where("doc_id is not null"))
    places = nodes.select("key", "places")
    for hubs in FIRST_HUBS, HUBS:
        everywhere = members.join(classes, "key").checkpoint()
        placed = everywhere if hubs == FIRST_HUBS else everywhere.where(F.col("size") <= HUBS)
        # Other hubs each round and for each third of the bands; buckets of one group have nearly the same.
        chance = F.pmod(F.xxhash64("key", "turn", "order"), F.lit(1 << 20))
        met = placed.where(chance * F.col("size") < hubs << 20).select("bucket", F.col("key").alias("b"), F.col("class").alias("class_b"))
        pairs = (placed.select("bucket", "size", F.col("key").alias("a"), F.col("class").alias("class_a")).join(met, "bucket")
                 .where((F.col("class_a") != F.col("class_b")) & ((F.col("a") < F.col("b")) | (F.col("size") > hubs)))
                 .select("a", "b", "class_a", "class_b").distinct())
        if hubs == HUBS:
            pairs = pairs.union(_with_centres(everywhere).checkpoint())
        pairs = (pairs.join(places.toDF("a", "places_a"), "a").join(places.toDF("b", "places_b"), "b")
                 .select("a", "b", "class_a", "class_b", agreeing("places_a", "places_b").alias("same")).where(F.col("same") >= LEAST_AGREEING))
        if hubs == FIRST_HUBS:
            # A text has some FIRST_HUBS x BANDS partners here.
            found = F.collect_list(F.struct(F.least("same", F.lit(SURE)).alias("same"), "b", "class_b"))
            best = pairs.groupBy("a", "class_a").agg(F.slice(F.sort_array(found, asc=False), 1, FIRST_COMPARED).alias("best"))
            pairs = best.select("a", "class_a", F.inline("best"))
        classes = _merge(classes, similar_pairs(pairs.checkpoint(), texts, frequencies).distinct().checkpoint())
    classes = _link_the_rest(members, classes, places, texts, frequencies)
    found = (signed.select("doc_id", "key").join(classes.select("key", "class"), "key", "left")
             .select("doc_id", F.coalesce("class", "key").alias("class")).checkpoint())
    named = found.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return found.join(named, "class").select("doc_id", "class_id", "class_size")


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """key and text of the wanted nodes (key, doc_id), one row each.

    A Bloom filter of the ids keeps most other documents out of the join.
    """
    bloom = filter_row(wanted.select(F.xxhash64("doc_id"))).checkpoint().scalar()
    docs = docs.select(F.col("doc_id").cast("long"), "text").where(might_contain(bloom, F.xxhash64(F.col("doc_id").cast("long"))))

    def with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in row_pieces(batches, "text", PIECE_BYTES):
            same = shingle(piece.column("text")).keys.view(np.int64) == piece.column("key").to_numpy()
            yield piece.filter(pa.array(same))

    # A repeated doc_id may belong to another text.
    found = docs.join(wanted.select("key", "doc_id"), "doc_id").select("key", "text").mapInArrow(with_key, "key long, text string")
    return found.checkpoint()


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that are the first of their class, columns unchanged.

    Of rows with a repeated doc_id, all stay or go together; rows without a
    doc_id stay.
    """
    later = near_duplicates(docs).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti")
