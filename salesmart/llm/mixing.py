"""Mixture of sources by target weights, drawn by a low-discrepancy schedule.

The documents of a source are shuffled, laid end to end and cut into blocks of
equally many words.  The mixture is a row of slots, each taking one block.  Slot
number i falls on the golden-ratio point frac(i * 0.618...), and the cumulative
weights of the sources say which source owns that point.  Such points fill the
unit interval evenly from the first slot on, so every stretch of the mixture
holds the sources in nearly their target shares.  The n-th slot of a source takes
its n-th block, and starts over when the blocks run out.

No task holds a whole source: running sums and ranks are taken in bounded parts.
Only the list of sources, one row each, passes through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.running import running_sum
from salesmart.llm.staging import staged

GOLDEN = 0.6180339887498949
PART_ROWS = 4000
CELLS = 4096


@dataclass(frozen=True)
class Recipe:
    """What a mixture takes: weights by source in turn, its size as a share of all words, and the most repeats."""

    weights: tuple[float, ...] = (3, 1, 2)
    share: float = 1.5
    max_repeats: float = 2.0
    block_words: int = 256


def count_words(text: Column) -> Column:
    """Number of runs without white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def target_words(sizes: dict[str | None, int], recipe: Recipe) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in order of their names, null last, get the weights in turn.  They
    divide the mixture by weight, but none takes more than ``max_repeats`` times
    its own words; what is over goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: recipe.weights[i % len(recipe.weights)] for i, s in enumerate(names)}
    targets = dict.fromkeys(names, 0.0)
    left, unfilled = recipe.share * sum(sizes.values()), [s for s in names if sizes[s] > 0]
    while unfilled:
        unit = left / sum(weight[s] for s in unfilled)
        full = [s for s in unfilled if weight[s] * unit > recipe.max_repeats * sizes[s]]
        for s in full or unfilled:
            targets[s] = recipe.max_repeats * sizes[s] if full else weight[s] * unit
            left -= targets[s]
        unfilled = [s for s in unfilled if s not in full] if full else []
    return targets


def _source_table(sized: DataFrame, recipe: Recipe) -> DataFrame:
    """A row per source: its number, words, parts, blocks, target, slots, and its stretch of the unit interval."""
    found = sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect()
    targets = target_words({s: n for s, n, _ in found}, recipe)
    sizes = {s: (n, rows) for s, n, rows in found}
    rows, at = [], 0
    for number, (source, target) in enumerate(targets.items()):
        words, docs = sizes[source]
        blocks, goal = -(-words // recipe.block_words), round(target)
        rounds, rest = divmod(goal, words) if words else (0, 0)
        slots = rounds * blocks + -(-rest // recipe.block_words)
        rows.append((source, number, words, -(-docs // PART_ROWS), blocks, target, goal, slots, at, at + slots))
        at += slots
    schema = (
        "source string, number int, source_size bigint, parts int, blocks bigint, target double,"
        " goal bigint, slots bigint, first bigint, last bigint"
    )
    return sized.sparkSession.createDataFrame(rows, schema).withColumn("all_slots", F.lit(at).cast("bigint"))


def _slots(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """The schedule: each slot with its source, the block it takes, and how many words of it."""
    total = sources.agg(F.coalesce(F.max("all_slots"), F.lit(0))).first()[0]
    cell = lambda at: F.floor(at * CELLS).cast("int")
    low, high = F.col("first") / F.col("all_slots"), F.col("last") / F.col("all_slots")
    owners = (
        sources.where("slots > 0")
        .select("number", low.alias("low"), high.alias("high"))
        .withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    )
    point = F.col("slot") * GOLDEN
    drawn = (
        sources.sparkSession.range(total)
        .select(F.col("id").alias("slot"))
        .withColumn("point", point - F.floor(point))
        .withColumn("cell", cell(F.col("point")))
        .join(owners, "cell")
        .where("low <= point and point < high")
        .select("number", "slot", F.floor(F.col("slot") / PART_ROWS).alias("part"), F.lit(1).alias("one"))
    )
    ranked = staged(running_sum(drawn, "number", "part", ["slot"], "one", "rank").select("number", "slot", "rank"), "slots")
    # Even points still miss a source's share by a few slots; those come last.
    late = (
        sources.join(ranked.groupBy("number").agg(F.count("*").alias("got")), "number", "left")
        .where(F.col("slots") > F.coalesce("got", F.lit(0)))
        .select("number", F.explode(F.sequence(F.coalesce("got", F.lit(0)), F.col("slots") - 1)).alias("rank"))
        .select("number", (F.lit(total) + F.col("rank")).alias("slot"), "rank")
    )
    words = F.lit(recipe.block_words)
    round_, block = F.floor(F.col("rank") / F.col("blocks")), F.col("rank") % F.col("blocks")
    left = F.col("goal") - round_ * F.col("source_size") - block * words
    return (
        ranked.unionByName(late)
        .join(sources, "number")
        .where("rank < slots")
        .select("number", "slot", block.alias("block"), F.least(words, left).alias("used"))
    )


def _mixed(docs: DataFrame, recipe: Recipe) -> tuple[DataFrame, DataFrame]:
    """All documents on their source's line of words, and the pieces of them that slots take."""
    sized = staged(docs.select("doc_id", F.col("source").cast("string"), count_words(F.col("text")).alias("size")), "sizes")
    sources = _source_table(sized, recipe)
    shuffled = (
        sized.join(sources, sized["source"].eqNullSafe(sources["source"]))
        .select("doc_id", sized["source"], "size", "number", "parts", "source_size", "target")
        .withColumn("order", F.xxhash64("doc_id", "size", F.lit("mixture")))
        .withColumn("part", F.pmod("order", "parts"))
    )
    line = staged(running_sum(shuffled, "number", "part", ["order", "doc_id"], "size", "begin"), "source-lines")
    end, words = F.col("begin") + F.col("size"), F.lit(recipe.block_words)
    pieces = (
        line.where("size > 0")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / words), F.floor((end - 1) / words))))
        .withColumn("from", F.greatest(F.col("begin") - F.col("block") * words, F.lit(0)))
        .withColumn("to", F.least(end - F.col("block") * words, words))
    )
    taken = (
        pieces.join(_slots(sources, recipe), ["number", "block"])
        .withColumn("words", F.least("to", "used") - F.col("from"))
        .where("words > 0")
    )
    return line, taken


def mixture(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """The mixture itself: ``slot``, ``source``, ``doc_id``, ``first_word`` (from 0) and ``words``.

    Read in order of slot, and within it of ``place``, it is the training text.
    """
    _, taken = _mixed(docs, recipe)
    first = F.col("block") * recipe.block_words + F.col("from") - F.col("begin")
    return taken.select("slot", F.col("from").alias("place"), "source", "doc_id", first.alias("first_word"), "words")


def mixture_shares(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """What the mixture takes of each row of ``docs(doc_id, source, text)``.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``taken``, repeats counted, and ``slots``: the places in the mixture that take
    words of the row, in order.  Rows without words have ``taken`` 0 and no slots; a null
    source is a source of its own.  Rows that repeat an id count separately.
    Runs over the same rows agree.
    """
    line, taken = _mixed(docs, recipe)
    # A row with words is known by its place on its source's line.
    sums = taken.groupBy("number", "begin").agg(
        F.sum("words").alias("taken"), F.sort_array(F.collect_list("slot")).alias("slots")
    )
    with_words = line.where("size > 0").join(sums, ["number", "begin"], "left")
    return with_words.unionByName(line.where("size = 0"), allowMissingColumns=True).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"),
        F.coalesce("slots", F.array().cast("array<bigint>")).alias("slots"),
    )


def mix_sources(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """The rows of ``docs`` as often as the mixture takes them, to the nearest whole document.

    Rows the mixture passes over, and those without words, are left out; rows it
    repeats come twice or more.
    Rows that share an id are taken equally often.
    """
    times = (
        mixture_shares(docs, recipe)
        .groupBy(F.col("doc_id").alias("taken_id"))
        .agg(F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("times"))
        .where("times > 0")
    )
    # Extra columns of the documents stay apart from those that the join adds.
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(times, F.col("doc_id").eqNullSafe(F.col("taken_id")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
