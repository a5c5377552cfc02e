"""Mix sources to target weights.

The mix is made of equal blocks of words.  Highest-quotient apportionment
(Sainte-Lague) turns the sources' targets into whole numbers of blocks, and each
source's blocks into whole quotas for its shards, so the totals are exact at
both levels.  Each shard then reads its documents in a seeded order, block after
block, going round again when its quota asks for more than it holds.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callstream.llm.texts import WORD, saved, word_count

#: A word with the white space before it.
SPACED_WORD = r"[\x20\x09-\x0D]*" + WORD

#: Words in a block at most, and blocks that the smallest target is made of at least.
#: Documents are read in order, so a small block cuts no more texts than a large one;
#: it only makes the quotas finer.
BLOCK_WORDS, LEAST_BLOCKS = 16, 64
#: Words in a shard, so many that rounding its quota to whole blocks hardly counts,
#: and the most shards of a source: the quota table has one row per source and shard.
#: In sources with more words the shards grow.
SHARD_WORDS, MAX_SHARDS = 65_536, 10_000
#: Relative weights, dealt to the sources in the order of their names.
WEIGHTS = (5, 2, 1)


def water_fill(sources: DataFrame, weight: str, cap: str, total: Column) -> DataFrame:
    """Add ``target``: the total shared by weight, none above its cap.

    What a capped source can't take goes to the others by weight until none is
    above.  The result is ``min(cap, level * weight)``, where the level is the
    highest of those found when sources are filled up in the order cap / weight.
    """
    order = Window.orderBy(F.col(cap) / F.col(weight), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = total - F.coalesce(F.sum(cap).over(before), F.lit(0))
    weights = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("_level", left / weights)
            .withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(F.col(cap).cast("double"),
                                          F.col("_level") * F.col(weight)))
            .drop("_level"))


def apportion(parties: DataFrame, group: list[str], order: list[str], claim: str,
              seats: str, out: str) -> DataFrame:
    """Share each group's ``seats`` among its rows by the highest quotients
    claim / (2k + 1), k being the seats a row has; ties go by ``order``.

    Nearly all seats follow from a divisor that can't give out too many; only
    the last few per row are ranked, so the work doesn't grow with the seats.
    A group without claims gets none.
    """
    whole = Window.partitionBy(*group)
    sized = (parties.withColumn("_sum", F.sum(claim).over(whole).cast("double"))
             .withColumn("_n", F.count(F.lit(1)).over(whole))
             .withColumn("_safe", F.col(seats) - F.col("_n") / 2))
    first = F.when((F.col("_safe") > 0) & (F.col("_sum") > 0),
                   F.floor(F.col(claim) * F.col("_safe") / F.col("_sum") + 0.5)).otherwise(0)
    more = F.when(F.col(claim) > 0, F.sequence(
        F.lit(0), (F.ceil(F.col(claim) * F.least(F.col("_n"), F.col(seats)) / F.col("_sum")) + 2)
        .cast("int")))
    started = (sized.withColumn("_first", first.cast("long"))
               .withColumn("_rest", F.col(seats) - F.sum("_first").over(whole)))
    quotients = started.withColumn("_k", F.explode_outer(more)).withColumn(
        "_q", F.col(claim) / (2 * (F.col("_first") + F.col("_k")) + 1))
    ranked = quotients.withColumn("_rank", F.row_number().over(
        whole.orderBy(F.desc_nulls_last("_q"), *order)))
    won = F.count(F.when(F.col("_q").isNotNull() & (F.col("_rank") <= F.col("_rest")), 1))
    keep = [c for c in parties.columns if c not in group + order]
    return ranked.groupBy(*dict.fromkeys(group + order)).agg(
        *[F.first(c).alias(c) for c in keep], (F.first("_first") + won).alias(out))


def join_on(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join in which null keys match each other; keeps the left keys."""
    other = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(other, same).drop(*[f"_{k}" for k in keys])


def source_targets(groups: DataFrame, share: float, weights: tuple[int, ...]) -> DataFrame:
    """One row per source: source_size, target and blocks wanted."""
    sizes = groups.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = (sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
        .withColumn("cap", 2 * F.col("source_size")))
    return water_fill(weighted, "weight", "cap",
                      share * F.sum("source_size").over(Window.partitionBy()))


def deal(sized: DataFrame, shard_words: int) -> DataFrame:
    """Add ``shard``: each source has as many as its own words fill."""
    wanted = F.ceil(F.sum("size") / shard_words)
    shards = sized.groupBy("source").agg(
        F.greatest(F.lit(1), F.least(F.lit(MAX_SHARDS), wanted)).alias("_shards"))
    return (join_on(sized, shards, ["source"])
            .withColumn("shard", F.pmod("_order", "_shards").cast("int")).drop("_shards"))


def mix(docs: DataFrame, share: float = 1.5, weights: tuple[int, ...] = WEIGHTS,
        block_words: int = BLOCK_WORDS, seed: int = 42) -> DataFrame:
    """Decide how many words of each document the mix takes, in equal blocks of
    ``block_words`` or fewer, if a source's target is small.

    Returns doc_id, size (words), source_size, target (of the source, in words),
    taken (words, repeats counted: up to 2 x size), and source.  ``extra``, the
    words taken beyond whole rounds, are the first of the text.  A null source is
    a source of its own, last in order; a null or blank text has size 0 and is
    never taken; repeated rows count one by one.  Reruns agree, whatever the
    files and partitions.
    """
    sized = deal(saved(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.xxhash64(F.col("doc_id"), F.lit(seed)).alias("_order"))), SHARD_WORDS)

    groups = sized.groupBy("source", "shard").agg(F.sum("size").alias("group_size"))
    targets = source_targets(groups.withColumnRenamed("group_size", "size"), share, weights)
    every = Window.partitionBy()
    least = F.min(F.when(F.col("target") > 0, F.col("target"))).over(every)
    block = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(least / LEAST_BLOCKS)))
    seats = F.round(F.sum("target").over(every) / F.col("_block")).cast("long")
    blocks = apportion(targets.withColumn("_block", block).withColumn("_seats", seats), [], ["source"],
                       "target", "_seats", "source_blocks").drop("_seats", "weight", "cap")
    quotas = apportion(join_on(groups, blocks, ["source"]), ["source"], ["shard"],
                       "group_size", "source_blocks", "quota")

    # texts without words take no place in line, so any number of them can be spread
    blank = F.when(F.col("size") == 0, F.col("_order"))
    line = (Window.partitionBy("source", "shard", blank).orderBy("_order", "doc_id", "size")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    read = F.least(F.col("quota") * F.col("_block"), 2 * F.col("group_size"))
    rounds = F.when(F.col("group_size") > 0, F.floor(read / F.col("group_size"))).otherwise(0)
    start = F.sum("size").over(line) - F.col("size")
    placed = (join_on(sized, quotas, ["source", "shard"])
              .withColumn("_start", start).withColumn("_rounds", rounds)
              .withColumn("extra", F.greatest(F.lit(0), F.least(
                  F.col("size"), read - F.col("_rounds") * F.col("group_size") - F.col("_start")))
                  .cast("long")))
    return placed.select(
        "doc_id", "size", "source_size", "target",
        (F.col("_rounds") * F.col("size") + F.col("extra")).cast("long").alias("taken"),
        "extra", "source")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each time that a
    document is taken, the last one cut to its first words where the quota ends
    inside it.  Options are those of ``mix``.
    """
    def copies(*order: str | Column) -> Column:
        return F.row_number().over(Window.partitionBy("doc_id").orderBy(*order))

    taken = (mix(docs, **options).withColumn("_copy", copies("source", "size"))
             .select("doc_id", "_copy", "size", "taken", "extra").where("taken > 0"))
    rows = docs.select("doc_id", F.struct(*[F.col(c) for c in docs.columns]).alias("_row"),
                       copies("source", word_count(F.col("text"))).alias("_copy"))
    whole_text = F.col("_row.text")
    whole = F.when(F.col("size") > 0, F.expr("(taken - extra) div size")).otherwise(0)
    times = F.array_repeat(F.lit(False), whole.cast("int"))
    cut = F.array_repeat(F.lit(True), F.when(F.col("extra") > 0, 1).otherwise(0))
    words = F.regexp_extract_all(whole_text, F.lit(SPACED_WORD), F.lit(0))
    first = F.array_join(F.slice(words, 1, F.greatest(F.col("extra"), F.lit(1)).cast("int")), "")
    text = F.when(F.col("_cut") & (F.col("extra") < F.col("size")), first).otherwise(whole_text)
    return (join_on(rows, taken, ["doc_id", "_copy"])
            .withColumn("_cut", F.explode(F.concat(times, cut)))
            .select(*[(text if c == "text" else F.col("_row")[c]).alias(c) for c in docs.columns]))
