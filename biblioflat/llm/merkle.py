"""Merkle manifest of a dataset: a tree over the rows of each group, and one over the groups' roots.

A tree's leaves stand in order and are cut into aligned blocks. One builder for each block hashes its nodes and
appends each to a log as soon as its children are complete, which is postorder. The place of a node in the log
follows from the sizes of the subtrees before it, so that a proof reads its siblings straight from the log, without
pointers or a search. Blocks' roots are the leaves of the next tier, until one block holds a whole tree.

Digests are lower-case hex SHA-256 and are hashed as that text. A node without a neighbour is hashed alone.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biblioflat.llm.tables import written

#: A block has 2 to this power leaves; its log takes 64 bytes for each.
BLOCK_LEVELS = 12
_LOG = "tree long, block long, size long, nodes binary"


def leaf_digest(*columns: str | Column) -> Column:
    """Digest of a row's values, each '-' if null, else its length in UTF-8 bytes, a colon and its text."""
    def field(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def place_in_log(level: int, i: int, leaves: int) -> int:
    """Place of the i-th node of a level in the postorder log of a block with so many leaves."""
    last = min((i + 1) << level, leaves) - 1
    return 2 * last - last.bit_count() + level


def _height(leaves: int) -> int:
    return (leaves - 1).bit_length()


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def block_log(digests: list[str], height: int) -> bytes:
    """The nodes over a block's leaves up to `height`, in the order in which they become complete."""
    log = bytearray(32 * (place_in_log(height, 0, len(digests)) + 1))
    nodes = digests
    for level in range(height + 1):
        for i, digest in enumerate(nodes):
            at = 32 * place_in_log(level, i, len(digests))
            log[at:at + 32] = bytes.fromhex(digest)
        nodes = [_hash("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return bytes(log)


def siblings(log: bytes, i: int, leaves: int, height: int) -> list[str]:
    """For each level below the root, '<' or '>' (the side) and the sibling's digest; '-' where there is none."""
    steps = []
    for level in range(height):
        beside = (i >> level) ^ 1
        if beside << level >= leaves:
            steps.append("-")
        else:
            at = 32 * place_in_log(level, beside, leaves)
            steps.append("><"[beside < i >> level] + log[at:at + 32].hex())
    return steps


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Logs of the trees over `nodes` (tree, place, size, digest), from the leaves up.

    size is the tree's number of nodes in that tier. A tree ends in the tier where one block holds all of them.
    """
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        size, first = rows["size"][0].as_py(), rows["place"][0].as_py()
        height = min(_height(size), BLOCK_LEVELS)
        log = block_log(rows["digest"].to_pylist(), height)
        return pa.table({"tree": rows["tree"][:1], "block": [first >> BLOCK_LEVELS], "size": [size], "nodes": [log]})

    tiers = []
    while True:
        blocks = nodes.groupBy("tree", F.shiftright("place", BLOCK_LEVELS).alias("block"))
        tiers.append(written(blocks.applyInArrow(build, _LOG), "merkle-log"))
        more = tiers[-1].where(F.col("size") > 1 << BLOCK_LEVELS)
        if more.isEmpty():
            return tiers
        nodes = more.select("tree", F.col("block").alias("place"), _root().alias("digest"),
                            F.ceil(F.col("size") / (1 << BLOCK_LEVELS)).alias("size"))


def _root() -> Column:
    """The last node of a log is the root of its block."""
    return F.lower(F.hex(F.substring("nodes", -32, 32)))


def _roots(tiers: list[DataFrame]) -> DataFrame:
    """tree and root of every tree."""
    whole = [t.where(F.col("size") <= 1 << BLOCK_LEVELS).select("tree", _root().alias("root")) for t in tiers]
    return reduce(DataFrame.unionByName, whole)


def _proofs(tiers: list[DataFrame], leaves: DataFrame, above: DataFrame) -> DataFrame:
    """`leaves` (tree, place, ...) with `steps`, their siblings up to the root of all.

    `above` holds the steps from each tree's root onwards (tree, steps).
    """
    def extract(members: pa.Table, logs: pa.Table) -> pa.Table:
        log = logs.slice(0, 1).to_pylist()[0]
        height = min(_height(log["size"]), BLOCK_LEVELS)
        inside = min(log["size"] - (log["block"] << BLOCK_LEVELS), 1 << BLOCK_LEVELS)
        mask = (1 << BLOCK_LEVELS) - 1
        steps = [siblings(log["nodes"], place & mask, inside, height) + log["steps"] for place in members["place"].to_pylist()]
        return members.append_column("steps", pa.array(steps, pa.list_(pa.string())))

    beyond = None
    for number in reversed(range(len(tiers))):
        whole = tiers[number].where(F.col("size") <= 1 << BLOCK_LEVELS).select("tree", "block").join(above, "tree")
        logs = tiers[number].join(whole if beyond is None else whole.unionByName(beyond), ["tree", "block"])
        members = leaves if number == 0 else (
            tiers[number - 1].where(F.col("size") > 1 << BLOCK_LEVELS).select("tree", F.col("block").alias("place")))
        schema = T.StructType([*members.schema.fields, T.StructField("steps", T.ArrayType(T.StringType()))])
        found = (members.groupBy("tree", F.shiftright("place", BLOCK_LEVELS)).cogroup(logs.groupBy("tree", "block"))
                 .applyInArrow(extract, schema))
        if number:
            beyond = written(found.select("tree", F.col("place").alias("block"), "steps"), "merkle-steps")
    return found


def _numbered(rows: DataFrame) -> DataFrame:
    """`rows` (group, key, leaf, ...) with the number of their tree, their place in it, and its size.

    Rows are sorted over the cluster; only one row for each partition and group is numbered in one place.
    """
    order = [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("leaf")]
    placed = written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "merkle-leaves")
    runs = placed.groupBy("part", "group").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    whole = Window.partitionBy("group")
    runs = runs.select(
        F.col("part").alias("of_part"), F.col("group").alias("of_group"), (F.dense_rank().over(Window.orderBy(F.col("group").asc_nulls_first())) - 1).cast("long").alias("tree"),
        F.sum("n").over(whole).alias("size"),
        (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    same = (F.col("part") == F.col("of_part")) & F.col("group").eqNullSafe(F.col("of_group"))
    return (placed.join(runs, same).withColumn("place", F.col("row") + F.col("shift"))
            .select(*rows.columns, "tree", "place", "size"))


def build_manifest(docs: DataFrame, columns: list[str], group_col: str, key_col: str,
                   keep: dict[str, Column] | None = None) -> DataFrame:
    """The digests and proofs of every row of `docs`.

    A row's leaf is the digest of `columns`; a tree holds the rows of one value of `group_col`, in ascending order
    of `key_col`, and the trees' roots stand in ascending order of that value, null first. Returns one row for each
    row, named leaf, subroot, root and steps (see `siblings`), after the columns that `keep` names and computes.

    Null values have their own sign in a leaf, null groups form a tree and null keys come first. Repeated rows are
    leaves of their own; rows with equal keys stand in the order of their leaves. Other columns of `docs` are
    ignored, whatever their names. An empty table gives an empty result.
    """
    kept = F.struct(*[c.alias(name) for name, c in (keep or {key_col: F.col(key_col)}).items()])
    rows = docs.select(F.col(group_col).alias("group"), F.col(key_col).alias("key"),
                       leaf_digest(*columns).alias("leaf"), kept.alias("kept"))
    leaves = _numbered(rows)
    tiers = _tiers(leaves.select("tree", "place", "size", F.col("leaf").alias("digest")))
    subroots = written(_roots(tiers).withColumnRenamed("root", "subroot"), "merkle-subroots")
    trunk = F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place")
    over = _tiers(subroots.select(*trunk, F.lit(subroots.count()).cast("long").alias("size"), F.col("subroot").alias("digest")))
    top = _roots(over).first()
    ends = _roots(over).select("tree", F.array().cast("array<string>").alias("steps"))
    above = written(_proofs(over, subroots.select(*trunk), ends).select(F.col("place").alias("tree"), "steps"), "merkle-steps")
    found = _proofs(tiers, leaves.select("tree", "place", "leaf", "kept"), above)
    return found.join(subroots, "tree").select("kept.*", "leaf", "subroot", F.lit(top and top["root"]).alias("root"), "steps")


def siblings_digest(steps: Column) -> Column:
    """Digest of a proof's siblings, from the leaf to the root."""
    return F.sha2(F.translate(F.array_join(steps, ""), "<>-", ""), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and the siblings of its proof."""
    def step(node: Column, beside: Column) -> Column:
        other = F.substring(beside, 2, 64)
        return F.sha2(F.when(beside.startswith("<"), F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(steps, leaf, step)
