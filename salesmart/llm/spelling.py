"""Spelling variants: words that differ by one letter, grouped under their most frequent form.

A single inserted, deleted or replaced letter leaves one half of a word as it was.
Each word is therefore searched twice: once its first half must match from the
start and the rest may hold the error, once the same from the end.  Both
searches walk an FM-index, whose intervals of ranks stand for all
words that share what has been matched so far.  The search from the end is the
same one over mirrored words.

The vocabulary is sorted and cut into shards of like size, each with an index of its
own.  Words that share a half are neighbours there, so a word is sent to the
one or two shards where its half can occur, not to all.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.staging import staged

LETTERS = r"A-Za-zÀ-ÿ"
WORDS_AT_ONCE = 100_000
SHARD_WORDS = 16_384
END = 0
SIGNS = 1 << 21


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n`` of the words in whole texts of ``docs(text)`` that are long and frequent enough.

    A word is a run of Latin letters up to U+00FF; only A to Z are lower-cased.
    Null texts have no words.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, words = Counter(), re.compile(f"[{LETTERS}]{{{min_length},}}").findall

        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                # Bytes are lower-cased in A to Z only.
                found.update(words((text.as_py() or b"").lower().decode()))
                if len(found) > WORDS_AT_ONCE:
                    yield passed_on()
                    found.clear()
        yield passed_on()

    counts = docs.select("text").mapInArrow(counted, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _codes(words: list[str]) -> np.ndarray:
    """Code points of all words, each followed by an end sign."""
    return np.frombuffer("".join(f"{word}\0" for word in words).encode("utf-32-le"), np.uint32).astype(np.int64)


class WordIndex:
    """An FM-index over distinct words that extends a match letter by letter from their start.

    It indexes the mirrored words, sorted, with an end sign before and after each.  The
    ranks of the end signs are then numbers of words, counted from 1.
    """

    def __init__(self, words: list[str]):
        mirrored = sorted((word[::-1], number) for number, word in enumerate(words))
        self.numbers = np.array([number for _, number in mirrored], np.int64)
        text = np.concatenate([[END], _codes([word for word, _ in mirrored])])
        size = len(text)
        # Suffixes count up to their end sign; ties keep their order in the text.
        ends = np.flatnonzero(text == END)
        left = ends[np.searchsorted(ends, np.arange(size))] - np.arange(size)
        rank, reach = text, 1
        while reach <= int(left.max()):
            further = np.where(left >= reach, np.append(rank[reach:], np.zeros(reach, np.int64)), 0)
            rank = np.unique(rank * (int(rank.max()) + 1) + further, return_inverse=True)[1]
            reach *= 2
        order = np.argsort(rank, kind="stable")
        self.before = text[order - 1]
        self.size = size + 1
        self.keys = np.sort(self.before * self.size + np.arange(size))

    def extend(self, sign: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the matches that go on with ``sign``."""
        return np.searchsorted(self.keys, sign * self.size + low), np.searchsorted(self.keys, sign * self.size + high)

    def _next_signs(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """All ways to go on from each interval with a letter: its number, the letter and the new interval."""
        # Words that share a start share the interval, which is looked through once.
        distinct, which = np.unique(low * self.size + high, return_inverse=True)
        begin, width = distinct // self.size, distinct % self.size - distinct // self.size
        of = np.repeat(np.arange(len(distinct)), width)
        places = np.arange(len(of)) - np.repeat(np.cumsum(width) - width, width) + begin[of]
        ways = np.unique(of * SIGNS + self.before[places])
        ways = ways[ways % SIGNS != END]
        of, sign = ways // SIGNS, ways % SIGNS
        after = self.extend(sign, begin[of], begin[of] + width[of])
        first = np.searchsorted(of, np.arange(len(distinct) + 1))
        count = np.diff(first)[which]
        source = np.repeat(np.arange(len(low)), count)
        way = np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count) + first[which][source]
        return source, sign[way], after[0][way], after[1][way]

    def near(self, words: list[str], halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of numbers: a word asked for, and an indexed word one edit away.

        The first ``halves`` letters must match, and the edit lies after them.
        """
        codes = _codes(words)
        start = np.concatenate([[0], np.flatnonzero(codes == END)[:-1] + 1])
        length = np.array([len(word) for word in words], np.int64)
        asked = np.arange(len(words))
        low, high, at = np.zeros(len(words), np.int64), np.full(len(words), len(self.numbers) + 1), 0
        edited: list[tuple[np.ndarray, ...]] = []
        while len(asked):
            free = np.flatnonzero(at >= halves[asked])
            if len(free):
                here, (low_, high_) = asked[free], (low[free], high[free])
                of, sign, *after = self._next_signs(low_, high_)
                due = codes[start[here[of]] + at]
                inserted = sign != due  # doubling the next letter is the same as doubling it after
                edited.append((here[of][inserted], np.full(inserted.sum(), at), after[0][inserted], after[1][inserted]))
                more = at < length[here]
                edited.append((here[more], np.full(more.sum(), at + 1), low_[more], high_[more]))
                other = inserted & (at < length[here[of]])
                edited.append((here[of][other], np.full(other.sum(), at + 1), after[0][other], after[1][other]))
            going = at < length[asked]
            asked, low, high = asked[going], low[going], high[going]
            low, high = self.extend(codes[start[asked] + at], low, high)
            alive = low < high
            asked, low, high, at = asked[alive], low[alive], high[alive], at + 1
        return self._matched(codes, start, edited)

    def _matched(self, codes: np.ndarray, start: np.ndarray, edited: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray]:
        """Follow edited words to their end without a further error."""
        asked, at, low, high = (np.concatenate(column) for column in zip(*edited)) if edited else [np.empty(0, np.int64)] * 4
        found = [np.empty((2, 0), np.int64)]
        while len(asked):
            sign = codes[start[asked] + at]
            low, high = self.extend(sign, low, high)
            alive = low < high
            done = alive & (sign == END) & (low > 0)  # rank 0 is the empty word
            found.append(np.stack([asked[done], self.numbers[low[done] - 1]]))
            alive &= sign != END
            asked, at, low, high = asked[alive], at[alive] + 1, low[alive], high[alive]
        pairs = np.unique(np.concatenate(found, axis=1), axis=1)
        return pairs[0], pairs[1]


def _first_half(length: int, mirrored: bool) -> int:
    """How many letters must match from the start, so that the two searches share every word between them."""
    return length - length // 2 if mirrored else length // 2


def _search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """How many indexed words are near each word asked for, and the most frequent of them."""
    words, known = asked["key"].tolist(), held["key"].tolist()
    if not words:
        return pd.DataFrame({"word": [], "n": [], "n_near": [], "near": [], "near_n": []})
    mirrored = bool(asked["mirrored"].iloc[0])
    halves = np.array([_first_half(len(word), mirrored) for word in words])
    pairs = [np.empty(0, np.int64)] * 2
    if known:
        pairs = WordIndex(known).near(words, halves)
    found = pd.DataFrame({"asked": pairs[0], "near": [known[i] for i in pairs[1]], "near_n": held["n"].to_numpy()[pairs[1]]})
    if mirrored:
        # Where the other half is whole too, the search from the start has found the pair.
        new = [not near.endswith(words[i][halves[i] :]) for i, near in zip(found["asked"], found["near"])]
        found = found[np.array(new, bool)].assign(near=lambda rows: rows["near"].str[::-1])
        words = [word[::-1] for word in words]
    best = found.sort_values(["asked", "near_n", "near"], ascending=[True, False, True]).drop_duplicates("asked").set_index("asked")
    result = pd.DataFrame({"word": words, "n": asked["n"], "n_near": np.bincount(found["asked"], minlength=len(words))})
    near = best["near"].reindex(result.index).astype(object)
    return result.assign(near=near, near_n=best["near_n"].reindex(result.index).astype("Int64"))


def most_frequent_neighbours(words: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """For each of the distinct ``words(word, n)``: ``n_near``, ``near`` and ``near_n``.

    These are the number of words that differ by one inserted, deleted or
    replaced letter, the most frequent of them (ties: the smallest), and its count.
    ``near`` and ``near_n`` are null if there is none.
    """
    ways = F.array(
        F.struct(F.lit(False).alias("mirrored"), F.col("word").alias("key")),
        F.struct(F.lit(True).alias("mirrored"), F.reverse("word").alias("key")),
    )
    both = words.select("n", F.explode(ways).alias("way")).select("way.*", "n")
    count = max(2, -(-2 * words.count() // shard_words))
    in_order = both.repartitionByRange(count, "mirrored", "key").withColumn("part", F.spark_partition_id())
    keys = staged(in_order.withColumn("shard", F.col("part") * 2 + F.col("mirrored").cast("int")).drop("part"), "word-shards")

    # One row for each shard.
    bounds = keys.groupBy("shard", "mirrored").agg(F.min("key").alias("first"), F.max("key").alias("last")).toPandas()
    sides = {way: bounds[bounds["mirrored"] == way].sort_values("first") for way in (False, True)}
    lists = {way: (side["shard"].tolist(), side["first"].tolist(), side["last"].tolist()) for way, side in sides.items()}

    @F.pandas_udf("array<int>")
    def where_half_occurs(keys: pd.Series, mirrored: pd.Series) -> pd.Series:
        found = []
        for key, way in zip(keys, mirrored):
            half, (shards, first, last) = key[: _first_half(len(key), way)], lists[way]
            found.append(shards[bisect_left(last, half) : bisect_right(first, half + chr(0x10FFFF))])
        return pd.Series(found, dtype=object)

    asked = staged(keys.withColumn("shard", F.explode(where_half_occurs("key", "mirrored"))), "asked-words")
    # Many words may share a frequent half, so those that ask one shard are divided too.
    sizes = asked.groupBy("shard").agg(F.ceil(F.count("*") / shard_words).cast("int").alias("chunks")).toPandas()
    chunks = F.broadcast(words.sparkSession.createDataFrame(sizes, "shard int, chunks int"))
    tasks, cell = 2 * int(sizes["chunks"].sum()) or 1, ["shard", "chunk"]
    held = keys.join(chunks, "shard").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    asking = asked.join(chunks, "shard").withColumn("chunk", F.pmod(F.xxhash64("key"), "chunks").cast("int"))
    spread = lambda rows: rows.drop("chunks").repartition(tasks, *cell).groupBy(*cell)
    schema = "word string, n bigint, n_near bigint, near string, near_n bigint"
    found = spread(held).cogroup(spread(asking)).applyInPandas(_search, schema)
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("rank"), "near")))
    merged = found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n"))


def spelling_forms(words: DataFrame, ratio: int = 5, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The usual spelling of each of the distinct ``words(word, n)``.

    A word's ``form`` is its most frequent neighbour, if that is at least ``ratio``
    times as frequent, else null.  Returns ``word``, ``form``, ``root`` (the last of
    the forms that follow one another from the word, or the word itself), ``n``,
    ``n_near`` (words one letter away) and ``form_n``.  No words give no rows.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    rows = staged(words.select("word", "n").where("word is not null"), "words")
    form = F.col("near_n") >= ratio * F.col("n")
    found = most_frequent_neighbours(rows, shard_words).select(
        "word", "n", "n_near", F.when(form, F.col("near")).alias("form"), F.when(form, F.col("near_n")).alias("form_n")
    )
    found = staged(found, "word-forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow by the ratio with every form, which bounds how many can follow one another.
    least, most = roots.join(found, "word").agg(F.min("n"), F.max("form_n")).first()
    longest = math.log(most / least, ratio) if least else 0
    for _ in range(math.ceil(math.log2(longest)) if longest > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
