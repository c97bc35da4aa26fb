"""A Merkle manifest of a corpus: one digest vouches for all rows, a short path proves a single one.

Rows are leaves of one tree per language.  Every node is labelled with the
interval of leaf ranks that it covers, so that family ties are comparisons of
intervals: the parent of a node is the node one level up whose interval contains
the node's own, and its siblings are what is left of the parent's interval.  The
digests of the languages' roots are leaves of one more tree, whose root stands for
the whole corpus.

Ranks come from a range-partitioned sort, and each join from a node to its parent
meets eight children at most, so no language has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelytics.llm.tables import keep_table, read_corpus

# Neighbouring nodes that share a parent.
ARITY = 8


def field_text(value: Column) -> Column:
    """The value's length in bytes and the value itself, or ``-`` for null, so that no two rows read alike."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """SHA-256 of all values of a row in lowercase hex."""
    return F.sha2(F.concat(*map(field_text, values)).cast("binary"), 256)


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``lo`` and ``hi``, their rank within the tree, and the tree's ``size``.

    Equal rows are told apart by their place in the table, so they spread over tasks as well.
    """
    keys = ["tree", *order, "row"]
    dealt = (leaves.withColumn("row", F.monotonically_increasing_id())
             .repartitionByRange(*keys).sortWithinPartitions(*keys)
             .withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}))
    placed = keep_table(dealt.drop("row"), "ranked-leaves")
    # A partition holds one run of each tree in it: far fewer rows than leaves.
    runs = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("n").over(tree).alias("size"))
    rank = F.col("place") + F.col("shift")
    return placed.join(runs, ["tree", "part"]).withColumns({"lo": rank, "hi": rank}).drop("part", "place", "shift")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and all levels of nodes above them, each with its ``children``; one node of a tree has no parent."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels = [leaves]
    while ARITY ** (len(levels) - 1) < largest:
        below, span = levels[-1], ARITY ** len(levels)
        children = F.array_sort(F.collect_list(F.struct("lo", "hi", "digest")))
        nodes = (below.where(F.col("size") * ARITY > span)
                 .groupBy("tree", "size", F.expr(f"lo div {span}").alias("bucket")).agg(children.alias("children"))
                 .select("tree", "size", F.col("children")[0]["lo"].alias("lo"),
                         F.element_at("children", -1)["hi"].alias("hi"), "children",
                         F.sha2(F.array_join("children.digest", "").cast("binary"), 256).alias("digest")))
        levels.append(keep_table(nodes, "manifest-level"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of each tree's root."""
    tops = [nodes.where(F.col("size") <= ARITY ** k).select("tree", "digest") for k, nodes in enumerate(levels)]
    result = tops[0]
    for more in tops[1:]:
        result = result.union(more)
    return result


def _with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``steps``, their siblings on each level up to the root of ``above``.

    ``above`` has one row per ``tree`` with the ``steps`` that lead on from the
    tree's root, and columns that all leaves of the tree inherit.
    """
    inherited = [name for name in above.columns if name not in ("tree", "steps")]
    found = None
    for level in reversed(range(len(levels))):
        nodes, span = levels[level], ARITY ** (level + 1)
        result = nodes.where(F.col("size") <= ARITY ** level).join(above, "tree")
        if found is not None:
            parents = found.select("tree", F.expr(f"lo div {span}").alias("bucket"), F.col("lo").alias("from"),
                                   F.col("hi").alias("to"), F.col("children").alias("family"),
                                   F.col("steps").alias("onward"), *inherited)
            before = F.filter("family", lambda node: node["hi"] < F.col("lo"))["digest"]
            after = F.filter("family", lambda node: node["lo"] > F.col("hi"))["digest"]
            step = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
            inner = (nodes.where(F.col("size") > ARITY ** level).withColumn("bucket", F.expr(f"lo div {span}"))
                     .join(parents, ["tree", "bucket"])
                     .where("from <= lo and hi <= to")
                     .withColumn("steps", F.concat(F.array(step), "onward")))
            result = result.unionByName(inner.select(result.columns))
        found = result
    return found.drop("lo", "hi", "size")


_NO_STEPS = "cast(array() as array<struct<before: string, after: string>>)"


def build_manifest(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``steps``, ``subroot`` (the digest of their tree) and ``root`` (that of all trees).

    ``leaves`` has ``tree`` (text, not null), ``digest`` and any other columns;
    those named by ``order`` rank the leaves of a tree, nulls first.  Rows that agree
    in all of them should have equal digests: only then is their order without effect.
    ``steps`` holds the siblings' digests ``before`` and ``after`` a node,
    from the leaf up to the root.  An empty table gives an empty result.
    """
    levels = _levels(_ranked(leaves, order))
    trunk = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("branch"), "digest")
    upper = _levels(_ranked(trunk, ["branch"]))
    root = _tops(upper).select("tree", F.expr(_NO_STEPS).alias("steps"), F.col("digest").alias("root"))
    above = keep_table(_with_paths(upper, root).select(F.col("branch").alias("tree"), "steps", "root",
                                                       F.col("digest").alias("subroot")), "manifest-trunk")
    return _with_paths(levels, above)


def fold(digest: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    return F.aggregate(steps, digest, lambda node, step: F.sha2(
        F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all siblings' digests, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), "")
                  .cast("binary"), 256)


def verify_documents(docs: DataFrame, seen_text: Column) -> DataFrame:
    """The manifest of ``docs``, and whether each row still proves itself with the text ``seen_text``.

    Columns: ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.
    Leaves ascend by ``doc_id`` within a ``lang``, nulls first; rows that share both are
    ordered by their digest.  Null is a value of its own everywhere, also as a language.
    Texts are only read for their digests and never shuffled.  Other columns of
    ``docs`` have no effect, and an empty table gives an empty result.
    """
    def digest(text: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    leaves = keep_table(docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        digest(F.col("text")).alias("digest"), digest(seen_text).alias("seen")), "leaves")
    proved = build_manifest(leaves, ["doc_id", "digest"]).withColumn("folded_root", fold(F.col("seen"), F.col("steps")))
    return proved.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                         proof_digest(F.col("steps")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def lower_third(doc_id: Column, text: Column) -> Column:
    """``text``, with A-Z in lower case where three divides the checksum of ``doc_id``."""
    capitals = "".join(map(chr, range(65, 91)))
    chosen = F.crc32(doc_id.cast("string").cast("binary")) % 3 == 0
    return F.when(chosen, F.translate(text, capitals, capitals.lower())).otherwise(text)


def manifest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all ``documents``, a third of which are checked with an altered text."""
    docs = read_corpus(spark, folder)
    return verify_documents(docs, lower_third(F.col("doc_id"), F.col("text")))
