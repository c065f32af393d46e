"""A manifest of a table: one hash for all rows, and for each row the proof that it is among them.

Every row is hashed to a leaf.  The leaves of each group (such as a language), in the order of
their key, form a binary hash tree; the roots of these trees, in the order of the groups, form the
last one.  A row's proof lists the siblings on its way to the root, so that anyone can check a row
without the table.

Trees are hashed in blocks of 32 nodes, one layer of blocks after the other, so that no task
holds more than a block however large a group is.  The top of each block then points to the top of
the block above it, with the siblings passed on that way.  Joining this table with itself doubles
the distance of every pointer and appends the siblings, until all tops reach the root.  Each leaf
at last takes over the way of its block's top.

Null values count as values of their own, also as group and key; null groups and keys come first.
Equal rows each have a leaf, one next to the other.  A single row is its own root, with an empty
proof.  An empty table has an empty manifest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.session import work_folder

#: Levels of a tree that are hashed at once, in blocks of 2 to this power.
LEVELS = 5


def digest(*texts: Column) -> Column:
    """The SHA-256 of some texts, one after the other, in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*texts), 256)


def leaf_of(*values: Column) -> Column:
    """A row's leaf: each value as its number of bytes, a colon and its text, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings of its proof lead to."""
    return F.aggregate(proof, leaf, lambda below, step: digest(step["before"], below, step["after"]))


def siblings(proof: Column) -> Column:
    """The hashes of a proof as one text, from the leaf to the root."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def numbered(rows: DataFrame, groups: list[str], order: list[str], folder: str) -> DataFrame:
    """``rows`` with their place (``spot``, from 0) in their group and the group's ``size``.

    The rows are sorted over all tasks and written to ``folder``; only the counts of each file and group are added up.
    """
    keys = [*groups, *order]
    # equal rows may go to several tasks
    (rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys, "_tie")
     .sortWithinPartitions(*keys).drop("_tie").withColumn("_line", F.monotonically_increasing_id()).write.parquet(folder))
    lines = rows.sparkSession.read.parquet(folder).withColumn("_part", F.shiftright("_line", 33))
    whole = Window.partitionBy(*[F.col(g) for g in groups], F.lit(0))
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (lines.groupBy(*groups, "_part").agg(F.min("_line").alias("_first"), F.count("*").alias("_rows"))
             .select(*[F.col(g).alias(f"_{g}") for g in groups], F.col("_part").alias("_of"), "_first",
                     F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
                     F.sum("_rows").over(whole).alias("size")))
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups], F.col("_part") == F.col("_of"))
    return lines.join(parts, same).withColumn("spot", F.col("_line") - F.col("_first") + F.col("_before")).select(
        *rows.columns, "spot", "size")


def height_of(size: Column) -> Column:
    """How often ``size`` nodes are paired until one is left."""
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)


def _levels(nodes: Column, count: Column) -> Column:
    """``nodes`` and the ``count`` levels above them, each hashed from pairs of the one below."""

    def above(level: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.shiftright(F.size(level) - 1, 1)), lambda i: digest(
            F.get(level, i * 2), F.coalesce(F.get(level, i * 2 + 1), F.lit(""))))

    steps = F.slice(F.array(*[F.lit(k) for k in range(LEVELS)]), F.lit(1), count)
    return F.aggregate(steps, F.array(nodes), lambda levels, _: F.concat(levels, F.array(above(F.element_at(levels, -1)))))


def _way(levels: Column, place: Column) -> Column:
    """The siblings, before or after, that the node at ``place`` of a block meets up to the block's top."""

    def step(level: Column, up: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(2), up)).cast("int")
        odd = at % 2 == 1
        return F.struct(F.when(odd, F.get(level, at - 1)).otherwise("").alias("before"),
                        F.when(odd, F.lit("")).otherwise(F.coalesce(F.get(level, at + 1), F.lit(""))).alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


def blocks(nodes: DataFrame, layer: int, finished: Column) -> DataFrame:
    """One row for each block of ``nodes`` (tree, height, spot, hash, row): the next layer's nodes, with their ``members``.

    ``members`` are the block's rows, each with its ``way`` to the block's top.  ``name`` names the top;
    that of a whole tree is named ``finished``.
    """
    count = F.least(F.col("height"), F.lit(LEVELS))
    grouped = nodes.groupBy("tree", "height", F.shiftright("spot", LEVELS).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("spot", "hash", "row"))).alias("nodes"))
    hashed = grouped.withColumn("levels", _levels(F.col("nodes.hash"), count))
    left = F.col("height") - count
    return hashed.select(
        "tree", left.alias("height"), F.col("block").alias("spot"),
        F.get(F.element_at("levels", -1), F.lit(0)).alias("hash"),
        F.when(left == 0, finished).otherwise(F.concat_ws("/", "tree", F.lit(layer), "block")).alias("name"),
        F.transform("nodes", lambda node, i: F.struct(
            node["hash"].alias("hash"), node["row"].alias("row"), _way(F.col("levels"), i).alias("way"))).alias("members"))


def manifest(table: DataFrame, fields: list[str], key: str, group: str, also: dict[str, Column] | None = None) -> DataFrame:
    """For each row of ``table``: its ``key``, ``leaf``, ``subroot`` (of its group), ``root`` and ``proof``.

    The leaf hashes ``fields``.  ``proof`` is an array of (before, after): the sibling on either side, empty where
    there is none.  ``also`` names further values to return for each row.
    """
    spark = table.sparkSession
    folder = work_folder(spark, "merkle")
    extra = also or {}
    table.select(F.col(group).alias("group"), F.col(key).alias("key"), leaf_of(*[F.col(f) for f in fields]).alias("hash"),
                 F.struct(F.col(key).alias("key"), *[value.alias(name) for name, value in extra.items()]).alias("row")
                 ).write.parquet(f"{folder}/leaves")
    leaves = numbered(spark.read.parquet(f"{folder}/leaves"), ["group"], ["key", "hash"], f"{folder}/sorted")
    groups = numbered(leaves.where("spot = 0").select("group", F.col("size").alias("leaves")), [], ["group"], f"{folder}/groups")
    groups = groups.select(F.col("group").alias("of"), F.col("spot").alias("tree"), F.col("size").alias("trees"),
                           height_of(F.col("leaves")).alias("height"))
    tallest, trees = groups.agg(F.max("height"), F.max("trees")).first()

    def climb(nodes: DataFrame, name: str, levels: int, finished: Column) -> tuple[DataFrame, list[DataFrame], int]:
        """The tops of all trees, the pointers between blocks, and the layers passed."""
        tops, pointers, layer = [], [], 0
        while True:
            path = f"{folder}/{name}-{layer}"
            blocks(nodes, layer, finished).write.parquet(path)
            layer += 1
            above = spark.read.parquet(path)
            pointers.append(above)
            above = above.drop("members").withColumn("row", F.struct("name"))
            tops.append(above.where("height = 0"))
            if levels <= layer * LEVELS:
                return reduce(DataFrame.union, tops), pointers, layer
            nodes = above.where("height > 0")

    leaves = leaves.join(groups, F.col("group").eqNullSafe(F.col("of"))).select("tree", "height", "spot", "hash", "row")
    subroots, (lowest, *inner), lower = climb(leaves, "rows", tallest or 0, F.concat(F.lit("tree "), F.col("tree")))
    last = subroots.select(F.lit(-1).alias("tree"), height_of(F.lit(trees or 0)).alias("height"), F.col("tree").alias("spot"),
                           "hash", "row")
    tops, upper, more = climb(last, "trees", (max(trees or 0, 1) - 1).bit_length(), F.lit(None).cast("string"))
    root = tops.select("hash").first()

    def pointing(layer: DataFrame, subroot: Column) -> DataFrame:
        return layer.select(F.col("name").alias("up"), F.explode("members").alias("m")).select(
            F.col("m.row.name").alias("node"), "up", F.col("m.way").alias("way"), subroot.alias("subroot"))

    none = F.lit(None).cast("string")
    ways = reduce(DataFrame.union, [pointing(layer, none) for layer in inner] + [pointing(upper[0], F.col("m.hash"))]
                  + [pointing(layer, none) for layer in upper[1:]])
    for doubling in range((lower + more - 2).bit_length()):  # a way leads through lower + more - 1 tops at most
        ways.write.parquet(f"{folder}/ways-{doubling}")
        ways = spark.read.parquet(f"{folder}/ways-{doubling}")
        onward = ways.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("way").alias("further"),
                             F.col("subroot").alias("passed"))
        ways = ways.join(onward, "up", "left").select(
            "node", F.col("next").alias("up"), F.when(F.col("further").isNull(), F.col("way")).otherwise(
                F.concat("way", "further")).alias("way"), F.coalesce("subroot", "passed").alias("subroot"))
    ways.write.parquet(f"{folder}/ways")
    ways = spark.read.parquet(f"{folder}/ways").select(F.col("node").alias("name"), F.col("way").alias("further"), "subroot")
    return lowest.select("name", "members").join(ways, "name").select("further", "subroot", F.explode("members").alias("m")).select(
        F.col("m.row.key").alias(key), *[F.col(f"m.row.{name}").alias(name) for name in extra], F.col("m.hash").alias("leaf"),
        "subroot", F.lit(root and root.hash).cast("string").alias("root"), F.concat("m.way", "further").alias("proof"))
