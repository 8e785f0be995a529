"""Group spelling variants: rare words one edit away from a much more frequent one.

Words are compared through an index of grams of variable length. A gram starts
at every letter of a word and grows while the index would still list too many
words under it, so common beginnings become long, selective grams and rare ones
stay short. Which substrings are that frequent is the gram dictionary: it holds
at most ``DICTIONARY_SHARE`` entries for each gram length, however many words there are.

Whether a gram ends depends on its own letters alone. So for each word it can be
worked out exactly how many of its grams a single edit can touch at most. Two words one
edit apart share all others, and therefore share one of the rarest grams of
each, counting one more than an edit can touch. Only the lists of those few grams are merged,
and every candidate is then verified.

Every list is split by the half of the word that an edit leaves alone, so no gram
brings a large group of words together in one task.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankwatch.llm.tables import cut

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST_GRAM = 2
#: A gram grows while it holds more than one in so many of all gram places.
DICTIONARY_SHARE = 5_000
#: Counters of gram frequencies: grams that fall together only blur the order of rarity.
COUNTERS = 1 << 18
#: Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 250_000


def word_counts(docs: DataFrame, column: str = "text", min_length: int = 7) -> DataFrame:
    """Occurrences ``n`` of each run of letters of at least ``min_length``, with A-Z in lower case."""
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    counts.update(runs(text.as_py().encode().lower().decode()))
                    if len(counts) > COUNTED_AT_ONCE:
                        yield packed(counts)
                        counts.clear()
        yield packed(counts)

    def packed(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.select(F.col(column).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class GramIndex:
    """Grams of a word, and how many of them one edit can touch.

    ``frequent`` holds the substrings that are too common to be grams unless they
    have ``longest`` letters or end the word.
    """

    def __init__(self, frequent: set[str], longest: int, counters: np.ndarray | None = None) -> None:
        self.frequent, self.longest, self.counters = frequent, longest, counters

    def grams(self, word: str) -> list[tuple[int, int]]:
        """Start and end of the gram at each place with at least two letters left."""
        found = []
        for start in range(len(word) - SHORTEST_GRAM + 1):
            end, last = start + SHORTEST_GRAM, min(start + self.longest, len(word))
            while end < last and word[start:end] in self.frequent:
                end += 1
            found.append((start, end))
        return found

    def touched(self, word: str, grams: list[tuple[int, int]]) -> int:
        """The most grams that one inserted, deleted or replaced letter can change."""
        n = len(word)
        # A gram that the word's end cut short may go on when a letter is added there.
        open_ended = sum(end == n and end - start < self.longest and word[start:end] in self.frequent for start, end in grams)
        # How many more grams cover a letter than the one before it.
        change = [0] * (n + 1)
        for start, end in grams:
            change[start] += 1
            change[end] -= 1
        return max(open_ended, *accumulate(change))

    def tokens(self, word: str, grams: list[tuple[int, int]]) -> list[str]:
        """The grams as texts; a repeated one is numbered."""
        seen: Counter[str] = Counter()
        out = []
        for start, end in grams:
            gram = word[start:end]
            out.append(f"{gram}{seen[gram] or ''}")
            seen[gram] += 1
        return out

    def keys(self, word: str) -> Iterator[tuple[str, int]]:
        """List keys of a word: each with the length of the shorter word of a pair."""
        grams = self.grams(word)
        rare = sorted((int(self.counters[crc32(t.encode()) % COUNTERS]), t) for t in self.tokens(word, grams))
        for shorter in (len(word), len(word) - 1):
            half = shorter // 2
            start, end = f"<{word[:half]}", f">{word[half - shorter:]}"
            for _, token in rare[: self.touched(word, grams) + 1]:
                yield token + start, shorter
                yield token + end, shorter


def gram_index(words: DataFrame, longest: int) -> GramIndex:
    """Build the gram dictionary and the order of rarity from all words."""

    def counted(of) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = Counter(x for word in batch.column(0).to_pylist() for x in of(word))
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["item", "n"])

        return words.select("word").mapInArrow(count, "item string, n long").groupBy("item").agg(F.sum("n").alias("n"))

    places = words.agg(F.sum(F.length("word"))).first()[0] or 0
    sizes = range(SHORTEST_GRAM, longest)
    parts = counted(lambda w: (w[i : i + k] for k in sizes for i in range(len(w) - k + 1)))
    frequent = {r["item"] for r in parts.where(F.col("n") > places / DICTIONARY_SHARE).collect()}
    index = GramIndex(frequent, longest)
    counters = np.zeros(COUNTERS, dtype=np.int64)
    places_of = lambda w: (str(crc32(t.encode()) % COUNTERS) for t in index.tokens(w, index.grams(w)))
    sums = counted(places_of).toPandas()  # at most COUNTERS rows
    counters[sums["item"].astype("int64").to_numpy()] = sums["n"].to_numpy()
    return GramIndex(frequent, longest, np.minimum(counters, 2**31 - 1).astype(np.int32))


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """Each pair of words one edit apart, both ways round: ``word``, ``near`` and ``near_n``."""
    spark = words.sparkSession
    # With grams this short, no edit can touch all grams of the shortest word.
    index = spark.sparkContext.broadcast(gram_index(words, min(5, min_length - 2)))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, m, w, n) for w, n in zip(*(c.to_pylist() for c in batch.columns), strict=True) for key, m in index.value.keys(w)]
            names = ["key", "shorter", "word", "n"]
            kinds = [pa.string(), pa.int32(), pa.string(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    found = words.select("word", "n").mapInArrow(listed, "key string, shorter int, word string, n long")
    # Keys go out as hashes: equal ones only bring candidates together.
    lists = found.select(F.xxhash64("key", "shorter").alias("key"), "shorter", "word", "n")
    a = lists.where(F.length("word") == F.col("shorter")).select("key", "word", "n").alias("a")
    b = lists.select("key", "word", "n").alias("b")
    longer = F.length("b.word") - F.length("a.word")
    pairs = a.join(
        b,
        (F.col("a.key") == F.col("b.key"))
        & ((longer == 1) | ((longer == 0) & (F.col("a.word") < F.col("b.word"))))
        & (F.levenshtein("a.word", "b.word", 1) == 1),
    )
    # A pair can share several grams.
    pairs = pairs.select(*[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in ("word", "n")]).distinct()
    one = F.struct(F.col("a_word").alias("word"), F.col("b_word").alias("near"), F.col("b_n").alias("near_n"))
    other = F.struct(F.col("b_word").alias("word"), F.col("a_word").alias("near"), F.col("a_n").alias("near_n"))
    return pairs.select(F.inline(F.array(one, other)))


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word: ``word`` and its last form as ``root``.

    Every step leads to a word several times as frequent, so chains are short;
    each pass doubles the steps taken.
    """
    most = forms.agg(F.max("form_n")).first()[0] or 1
    found = forms.select("word", F.col("form").alias("root"))
    for _ in range(int(math.log2(max(most, 2))).bit_length()):
        further = found.select(F.col("word").alias("_via"), F.col("root").alias("_next"))
        found = cut(found.join(further, F.col("root") == F.col("_via"), "left").select("word", F.coalesce("_next", "root").alias("root"), "_next"))
        if found.where("_next IS NOT NULL").isEmpty():
            return found.drop("_next")
        found = found.drop("_next")
    return found


def group_variants(
    docs: DataFrame, column: str = "text", min_length: int = 7, min_count: int = 2, times: int = 10
) -> DataFrame:
    """Spelling variants among the words of a text column.

    Returns a row for each word of at least ``min_length`` letters (4 or more)
    that occurs ``min_count`` times: its count ``n``; the number of words one
    inserted, deleted or replaced letter away, ``n_near``; the most frequent of
    those as ``form`` (of equals the first in code-point order) with its count
    ``form_n``, if it occurs at least ``times`` (2 or more) as often, else null;
    and ``root``, the last word reached from form to form, the word itself if it
    has none. Null and empty texts have no words; repeated rows count each time.
    """
    if min_length < 4 or times < 2:
        raise ValueError("words need 4 letters or more, and a form must be at least twice as frequent")
    words = cut(word_counts(docs, column, min_length).where(F.col("n") >= min_count))
    # Most frequent first, then in code-point order.
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(words, min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    is_form = -F.col("best.less") >= times * F.col("n")
    rated = cut(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.form")).alias("form"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        )
    )
    ends = roots(rated.where("form IS NOT NULL"))
    return rated.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
