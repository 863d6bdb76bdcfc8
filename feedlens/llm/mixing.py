"""Mixing sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled and laid end to end, and the stream is cut into blocks of equally many
words. The mix is a row of slots. Slot i falls on point i*g/n of the unit interval, with g/n close to the golden
ratio, and the sources own stretches of that interval in proportion to their targets, so every stretch of the
mix has nearly the target shares. A source's slots take its blocks in turn. Built-in expressions only."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import free_name, read, stored, total_before

GOLDEN = (math.sqrt(5) - 1) / 2
MAX_SLOTS = 2 ** 31  # keeps slot * step within a long
ORDER_BUCKETS = 4096


def word_count(text):
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), epochs: int = 3) -> DataFrame:
    """One row per source: source_no (code-point order, null last), source_size and target.

    The sources weigh `weights` in turn and share the sum of all sizes. A target stops at `epochs` times its
    source's size, and the excess is shared again by weight until none is above. That end state has one common
    level: each target is the smaller of its limit and weight * level. Sources sorted by limit / weight reach
    their limits in that order, which gives the level from running sums of one row per source."""
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = (by_source.withColumn("source_no", number.cast("long"))
               .withColumn("w", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("source_no") % len(weights) + 1).cast("int")))
               .withColumn("most", F.col("source_size") * F.lit(float(epochs))))
    order = Window.orderBy(F.col("most") / F.col("w"), "source_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("w").over(every) - F.coalesce(F.sum("w").over(before), F.lit(0.0))))
    levels = weighed.withColumn("level", level).withColumn("free", F.col("level") * F.col("w") <= F.col("most"))
    common = F.min(F.when(F.col("free"), F.struct(F.col("most") / F.col("w"), "source_no", "level"))).over(every)["level"]
    return levels.select("source", "source_no", "source_size",
                         F.least(F.col("most"), F.coalesce(common * F.col("w"), F.col("most"))).alias("target"))


def schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """One row per slot of the mix: slot, source_no, block, and words, how many of the block's first words it takes.

    `sources` has source_no, source_size and target. A source gets as many slots as whole passes over its
    blocks need, then those that fill the rest of its target, the last one only partly. The slots' points are
    the n multiples of g modulo n with g prime to n: each cell of the interval is hit exactly once."""
    size, whole = F.col("source_size"), F.floor("target").cast("long")
    plan = (sources.filter("source_size > 0").select("source_no", size.alias("size"), F.ceil(size / block_words).alias("blocks"),
                                                      F.expr("floor(target) div source_size").alias("passes"), (whole % size).alias("rest"))
            .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block_words)))
    begin = F.sum("slots").over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)) - F.col("slots")
    plan = stored(plan.filter("slots > 0").withColumn("begin", begin), "mix-plan")
    n = plan.agg(F.sum("slots")).first()[0] or 0
    step = max(1, round(n * GOLDEN))
    while n and math.gcd(step, n) > 1:
        step += 1
    # Each source's cells are listed per coarse stretch of the interval, so that slots find theirs by an equality join.
    width = max(1, -(-n // ORDER_BUCKETS))
    stretches = plan.withColumn("stretch", F.explode(F.expr(f"sequence(begin div {width}, (begin + slots - 1) div {width})")))
    slots = (plan.sparkSession.range(n).withColumnRenamed("id", "slot").withColumn("cell", F.col("slot") * step % max(n, 1))
             .withColumn("stretch", F.expr(f"cell div {width}")))
    slots = slots.join(stretches, "stretch").filter("cell >= begin AND cell < begin + slots").withColumn("one", F.lit(1))
    ranked = total_before(slots, "source_no", F.expr(f"slot div {width}"), ["slot"], "one", "rank")
    block = F.col("rank") % F.col("blocks")
    left = F.col("rest") - block * block_words
    return ranked.select("slot", "source_no", block.alias("block"),
                         F.when(F.expr("rank div blocks < passes"), F.lit(block_words)).otherwise(F.least(left, F.lit(block_words))).alias("words"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), epochs: int = 3, block_words: int = 512, seed: int = 7,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per row of `docs`: id, source, size (words), source_size, target (its source's) and taken.

    `taken` counts the document's words in the mix, repeats included; it is at most `epochs` times its size.
    Every source's taken words add up to its target without the fraction. The order within a source is a seeded
    hash of the id, so reruns agree. Null texts have size 0, null sources form one source, and a corpus
    without words gives targets and takes of 0. Blocks grow with the corpus to bound the number of slots."""
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                               F.monotonically_increasing_id().alias("row")), "word-counts")
    sources = stored(source_targets(sizes, weights, epochs), "mix-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    block_words = max(block_words, -(-2 * total // MAX_SLOTS))

    used = (schedule(sources, block_words).groupBy("source_no", "block")
            .agg(F.count_if(F.col("words") == block_words).alias("times"), F.max(F.when(F.col("words") < block_words, F.col("words"))).alias("cut")))
    rows = sizes.join(sources.withColumnRenamed("source", "_source"), sizes["source"].eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.withColumn("mixed", F.xxhash64(F.lit(seed), "id"))
    bucket = F.shiftrightunsigned("mixed", 52).cast("int")  # 4,096 of them
    # Order within a bucket: the unsigned value of the hash; equal hashes by id, size and row.
    laid = total_before(rows.withColumn("low", F.shiftrightunsigned("mixed", 1)), "source_no", bucket, ["low", "id", "size", "row"], "size", "begin")
    last = F.expr(f"(begin + greatest(size, 1) - 1) div {block_words}")
    pieces = laid.withColumn("block", F.explode(F.sequence(F.expr(f"begin div {block_words}"), last)))
    start = F.greatest(F.col("begin") - F.col("block") * block_words, F.lit(0))
    end = F.least(F.col("begin") + F.col("size") - F.col("block") * block_words, F.lit(block_words))
    words = (F.coalesce("times", F.lit(0)) * (end - start) + F.greatest(F.least(end, F.coalesce("cut", F.lit(0))) - start, F.lit(0)))
    return (pieces.join(used, ["source_no", "block"], "left").withColumn("words", words)
            .groupBy("row", F.col("id").alias(id_col), "source_no", "size", "source_size", "target").agg(F.sum("words").alias("taken")).drop("row"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """`docs` as often as the mix takes them: each row round(taken / size) times, with its columns unchanged.

    Rows that share an id count together; documents without words take no part in the mix and are left out."""
    key, times = free_name(docs, "mix_id"), free_name(docs, "times")
    copies = (mix(docs, id_col=id_col, **options).groupBy(F.col(id_col).alias(key))
              .agg(F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias(times)).filter(F.col(times) > 0))
    return (docs.join(copies, docs[id_col].eqNullSafe(copies[key]))
            .withColumn(times, F.explode(F.array_repeat(F.lit(1), F.col(times)))).drop(key, times))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document so that sources weigh 1, 2, 3 in turn."""
    return mix(read(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken")
