"""Grouping words with their more frequent spelling variants.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Every word is a path in a trie of all words and, read from its end,
one in a trie of reversed words. Near words meet in a pair of nodes: the one
before the changed letter and the one after it. Nodes are numbered by a 64-bit
hash of the letters that lead to them, so all tasks number them alike without
a shared table. A pair of nodes leaves open one letter at most, so few words
meet in it, however frequent they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscope.session import fresh_dir

#: Runs of Latin letters.
LETTERS = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# How a word comes to a pair of nodes: whole, without a letter, or without one that repeats the letter before it.
_WHOLE, _CUT, _CUT_REPEAT = 0, 1, 2


def letter_runs(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per run of letters in `text`, as `word`, with A to Z in lower case, beside the columns `keep`."""
    return docs.select(*keep, F.explode(F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))).alias("word"))


def _node_pairs(word: Column) -> Column:
    """The pairs of trie nodes in which a word meets its near words."""
    node = lambda text: F.xxhash64(text)
    end = F.length(word)

    def cut(i: Column) -> Column:
        repeats = (i > 1) & (F.substr(word, i, F.lit(1)) == F.substr(word, i - 1, F.lit(1)))
        return F.struct(node(F.substr(word, F.lit(1), i - 1)).alias("before"), node(F.substr(word, i + 1)).alias("after"),
                        F.when(repeats, _CUT_REPEAT).otherwise(_CUT).alias("how"))

    def whole(i: Column) -> Column:
        return F.struct(node(F.substr(word, F.lit(1), i)).alias("before"), node(F.substr(word, i + 1)).alias("after"), F.lit(_WHOLE).alias("how"))

    return F.concat(F.transform(F.sequence(F.lit(1), end), cut), F.transform(F.sequence(F.lit(0), end), whole))


def near_words(counts: DataFrame) -> DataFrame:
    """For each word of `counts` (word, n; words are distinct and not empty)
    that has near words: n_near, their number, and `top`, the most frequent one
    with its count, the first in code-point order if several are."""
    at = counts.select("word", "n", F.inline(_node_pairs(F.col("word"))))
    met = at.groupBy("before", "after").agg(F.collect_list(F.struct((-F.col("n")).alias("rank"), "word", "how")).alias("words"))
    met = met.where(F.size("words") > 1).select(F.array_sort("words").alias("words"))
    # Of a run of equal letters any may be missing; only the first counts, so that each pair of words meets once.
    near = lambda a, b: (a["word"] != b["word"]) & F.when(a["how"] == _WHOLE, b["how"] == _CUT).when(b["how"] == _WHOLE, a["how"] == _CUT).otherwise(True)
    each = met.select(F.explode(F.transform("words", lambda a: F.struct(a["word"].alias("word"), F.filter("words", lambda b: near(a, b)).alias("others")))).alias("of"))
    found = each.select("of.word", F.size("of.others").alias("n"), F.get("of.others", 0).alias("top")).where("n > 0")
    top = F.min(F.struct("top.rank", "top.word"))
    return found.groupBy("word").agg(F.sum("n").alias("n_near"), top.alias("top")).select(
        "word", "n_near", F.struct(F.col("top.word").alias("word"), (-F.col("top.rank")).alias("n")).alias("top"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word's forms lead to; `forms` has word and form.

    Each round doubles the way that is covered. As counts grow from form to
    form, a way has a few dozen steps at most.
    """
    spark = forms.sparkSession
    ways = forms.select("word", F.col("form").alias("root"))
    while True:
        path = fresh_dir(spark, "spelling-ways")
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(path)
        ways = spark.read.parquet(path)
        if ways.where("moved").isEmpty():
            return ways.select("word", "root")
        ways = ways.select("word", "root")


def group_spellings(words: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Each word with the more frequent word that it is probably a variant of.

    `words` has a row per occurrence, in `word`; other columns are not read,
    and NULL is no word. Words with fewer than `least_letters` letters or
    `least_count` occurrences are left out. Returns word, n (occurrences),
    n_near (near words, 0 if none), `form` and form_n: the most frequent near
    word and its count if that is at least `ratio` (2 or more) times n, else
    NULL (of equally frequent ones the first in code-point order); and `root`,
    where following forms ends: the word itself if it has none. An empty table
    gives an empty result.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    spark = words.sparkSession
    path = fresh_dir(spark, "spelling-counts")
    (words.where((F.length("word") >= least_letters) & (F.length("word") > 0))
     .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count).write.parquet(path))
    counts = spark.read.parquet(path)
    path = fresh_dir(spark, "spelling-forms")
    is_form = F.col("top.n") >= ratio * F.col("n")
    (counts.join(near_words(counts), "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("top.word")).alias("form"), F.when(is_form, F.col("top.n")).alias("form_n"))
     .write.parquet(path))
    found = spark.read.parquet(path)
    return (found.join(_roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
