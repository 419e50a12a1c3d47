"""A signed-off list of a dataset's rows: a hash tree for each source, and one over the sources.

Every node is labelled with the interval of leaf ranks that it covers. A node's
ancestors are those whose intervals contain its own, and its siblings are what is
left of the parent's interval without it. Levels are joined one by one, each on the
stretch of ranks that a parent covers. So no source has to fit a task, however
large it is, and a row's proof is passed down from the root instead of being
gathered for each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerkit.session import shared_dir

#: Nodes that one parent covers.
FAN_OUT = 16


def row_digest(*values: Column) -> Column:
    """The SHA-256 of the values as text, in hex; each has its length before it, and a null is a dash."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def recompute_root(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, digest, lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of all siblings in a proof, from the row's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _ranked(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Add ``low``, the rank from 0 within the tree, and ``leaves``, how many rows the tree has.

    Rows are sorted over all partitions. A rank is the place within the partition
    plus what earlier partitions hold of the tree.
    """
    ordered = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    ordered = ordered.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}).checkpoint()
    ahead = Window.partitionBy(tree).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # A row for each tree and partition in which it occurs.
    stretches = ordered.groupBy(tree, "part").agg(F.min("place").alias("first"), F.count("*").alias("held"))
    stretches = stretches.select(
        tree,
        "part",
        (F.coalesce(F.sum("held").over(ahead), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("held").over(Window.partitionBy(tree)).alias("leaves"),
    )
    ranked = ordered.join(stretches, [tree, "part"]).withColumn("low", F.col("place") + F.col("shift"))
    return ranked.drop("part", "place", "shift")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, level by level; those above the leaves hold their children."""
    levels, span = [leaves.withColumn("high", F.col("low") + 1)], 1
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    while span < most:
        below = levels[-1].filter(F.col("leaves") > span)
        span *= FAN_OUT
        child = F.struct("low", "high", "digest")  # FAN_OUT at most
        nodes = below.groupBy("tree", "leaves", F.floor(F.col("low") / span).alias("bucket")).agg(
            F.sort_array(F.collect_list(child)).alias("children")
        )
        levels.append(
            nodes.select(
                "tree",
                "leaves",
                "children",
                F.col("children")[0]["low"].alias("low"),
                F.element_at("children", -1)["high"].alias("high"),
                F.sha2(F.array_join("children.digest", ""), 256).alias("digest"),
            ).checkpoint()
        )
    return levels


def _proven(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``top`` (their tree's root), and with the proof and the other columns of ``above``.

    ``above`` has a row for each tree, with the proof from the tree's root on.
    """
    passed = [c for c in above.columns if c not in ("tree", "proof")]
    parents: DataFrame | None = None
    for depth in reversed(range(len(levels))):
        nodes, span = levels[depth], FAN_OUT**depth
        found = nodes.filter(F.col("leaves") <= span).join(above, "tree").withColumn("top", F.col("digest"))
        if parents is not None:
            reach = span * FAN_OUT
            inner = nodes.filter(F.col("leaves") > span).withColumn("bucket", F.floor(F.col("low") / reach))
            outer = parents.select(
                "tree",
                F.floor(F.col("low") / reach).alias("bucket"),
                F.col("low").alias("from"),
                F.col("high").alias("to"),
                F.col("children").alias("run"),
                "proof",
                "top",
                *passed,
            )

            def others(run: Column) -> Column:
                return F.array_join(F.transform(run, lambda c: c["digest"]), "")

            step = F.struct(
                others(F.filter("run", lambda c: c["high"] <= F.col("low"))).alias("left"),
                others(F.filter("run", lambda c: c["low"] >= F.col("high"))).alias("right"),
            )
            joined = inner.join(outer, ["tree", "bucket"]).filter("from <= low AND high <= to")
            joined = joined.withColumn("proof", F.concat(F.array(step), "proof")).drop("bucket", "from", "to", "run")
            found = found.unionByName(joined)
        parents = found
    return parents


def _nothing_above(spark: SparkSession) -> DataFrame:
    return spark.range(1).select(
        F.lit("").alias("tree"), F.array().cast("array<struct<left:string,right:string>>").alias("proof")
    )


def prove_rows(rows: DataFrame, digest_col: str = "leaf", id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Add ``subroot`` (the source's root), ``root`` and ``proof`` to rows that have a digest.

    A source's rows are in the order of their ids, null first, and sources in the
    order of their UTF-8 bytes; rows without a source come first and are one of
    their own. ``proof`` lists the siblings of the row and of each of its ancestors:
    what stands left and right of it, as joined digests. Rows that share an id are
    in the order of their digests, and equal ones each have a proof. Other columns
    are kept, except that columns called like those added are replaced. An empty
    table gives no rows.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    added = ("subroot", "root", "proof")
    kept = F.struct(*(F.col(f"`{c}`") for c in rows.columns if c.lower() not in added)).alias("row")
    # "=" keeps an empty source apart from a missing one, and the order as it is.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(id_col).alias("id"), F.col(digest_col).alias("digest"), kept)
    levels = _levels(_ranked(leaves.checkpoint(), "tree", ["id", "digest"]).drop("id"))

    tops = None
    for depth, nodes in enumerate(levels):
        done = nodes.filter(F.col("leaves") <= FAN_OUT**depth).select("tree", "digest")
        tops = done if tops is None else tops.unionByName(done)
    sources = tops.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    over = _proven(_levels(_ranked(sources, "tree", ["source"])), _nothing_above(spark))
    over = over.select(F.col("source").alias("tree"), "proof", F.col("top").alias("root")).checkpoint()
    return _proven(levels, over).select("row.*", F.col("top").alias("subroot"), "root", "proof")
