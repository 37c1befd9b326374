"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import documents, stored, word_count

#: Weights handed to the sources in name order, again and again.
WEIGHTS = (5, 2, 1)
#: Most copies of a source's words that its target may ask for.
MOST_COPIES = 3
#: Parts that the documents of one source and size band are numbered in.
BLOCKS = 256


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``(source, source_no, source_size, target)`` from rows of ``(source, size)``.

    Sources are ordered by code point with null last and weighed in turn.  The
    targets share the size of all documents by weight; one that would exceed
    ``most_copies`` times its source's size stops there, and the rest is shared
    again among the others.  That ends at one level, in words per weight, common
    to all uncapped sources.  Sources reach their caps in the order of cap over
    weight, and the level is the one at which the first source stays uncapped.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    turn = F.pmod(F.col("source_no") - 1, F.lit(len(weights)))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name).cast("long"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * float(most_copies))
        .withColumn("capped_before", F.sum("cap").over(by_cap) - F.col("cap"))
        .withColumn("weight_before", F.sum("weight").over(by_cap) - F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - F.col("capped_before")) / (F.sum("weight").over(everything) - F.col("weight_before")))
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything))
    )
    target = F.least(F.col("cap"), F.col("level") * F.col("weight"))
    return sources.select("source", "source_no", "source_size", F.coalesce(target, "cap").cast("double").alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    most_copies: int = MOST_COPIES,
    seed: int = 0,
    row_key: tuple[str, ...] = (),
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies, taken``.

    Within a source every document is expected ``target / source_size`` times.
    The documents are numbered from short to long, so that the running sum of
    expected copies meets every length alike; one offset per source, drawn from
    ``seed``, is added to it, and a document is taken once for each whole number
    that the sum crosses.  Runs with one seed agree.

    The numbering runs in blocks, a fixed number for each source and size band,
    whose sums are chained afterwards: a source that holds most rows spreads
    over all of them.  Null texts have size 0; a source without words has
    target 0 and none of its documents is taken.  Repeated rows are numbered,
    and taken, one by one; columns of ``row_key`` tell them apart and are returned too.
    """
    sized = stored(
        docs.select("doc_id", *row_key, "source", word_count(F.col("text")).alias("size"))
        .withColumn("band", F.floor(4 * F.log2(F.col("size") + 1)).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int"))
    )
    targets = stored(source_targets(sized, weights, most_copies))
    rows = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop("source")
    place = ["source_no", "band", "block"]
    earlier = Window.partitionBy("source_no").orderBy("band", "block")
    blocks = rows.groupBy(*place).count().withColumn("before", F.sum("count").over(earlier) - F.col("count")).drop("count")
    number = F.col("before") + F.row_number().over(Window.partitionBy(*place).orderBy("size", "doc_id", *row_key))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source_no", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    crossed = F.floor(F.col("number") * expected + offset) - F.floor((F.col("number") - 1) * expected + offset)
    return (
        rows.join(blocks, place)
        .withColumn("number", number)
        .withColumn("copies", crossed.cast("long"))
        .select("doc_id", *row_key, "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it.

    The rows are stored with a number of their own, so that rows without an id,
    or with one id, each get the copies that the mix gives them.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    copies = mix_sources(rows, row_key=("_row",)).where("copies > 0").select("_row", F.col("copies").cast("int").alias("_copies"))
    taken = rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return taken.select(*docs.columns)


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents."""
    return mix_sources(documents(spark, folder))
