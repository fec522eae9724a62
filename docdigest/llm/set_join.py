"""Joining documents whose sets of word shingles have a high Jaccard similarity, without losing a link.

Similar sets differ in few shingles, and how many can differ follows from the
sizes.  Sizes are grouped into bands so that similar sets lie in the same band
or in neighbouring ones.  For each band the shingles are dealt by hash into
more parts than can differ, and each part is reduced to the XOR of its hashes.
The Hamming distance of two such parity sketches, counted in parts, is never
more than the number of shingles that differ; so two similar sets agree in
some part (pigeonhole), and a join on the parts finds every candidate pair.
Candidates are then verified on the sets themselves.

Groups of copies may be huge.  Equal sets are first folded into one.  Members of
a group are then compared with a few of them, which connects most copies.  Only
members that are still apart are compared with all others: in blocks, by a
second parity sketch of single bits whose Hamming distance is a closer bound.
Near copies share many groups, so two members are compared in the largest one.
Blocks return members and links, never all pairs that may be similar.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docdigest.llm.common import join_groups, numbered, stage
from docdigest.llm.components import components
from docdigest.llm.shingles import mixed, shingle_set
from docdigest.operators.util import bounded_broadcast

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
#: Least similarity in percent.
SIMILARITY = 80

SKETCH = "n_shingles bigint, set_hash bigint, bits binary"

# Rounds in which members of a group are compared with a few of them.
PIVOT_ROUNDS = 2
# Members of a group that are compared with each other at a time, on average.
BLOCK = 256
# Shingles in a block of whole sets, on average.
BLOCK_SHINGLES = 1 << 16
# Largest groups of each member that are searched for one that two members share.
LARGEST_GROUPS = 12


@lru_cache(maxsize=64)
def size_bands(percent: int) -> list[int]:
    """First size of each band: the smallest that is too large for the first size of the band before."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(edges[-1] * 100 // percent + 1)
    return edges


def most_different(size: int, percent: int) -> int:
    """Shingles in which two similar sets can differ when neither is larger than ``size``."""
    return 2 * size * (100 - percent) // (100 + percent)


def sketch_parts(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The parts by which a set is joined, as 64-bit keys.

    A set takes part in the join of its own band and of the next one.  With
    ``d`` shingles that can differ and ``spare`` more parts than ``d``, at
    least ``spare`` parts agree.  All sets rank parts in the same way, so the
    highest-ranked part that agrees is among the first ``d + 1`` of both sets,
    and only these are used.  Ranking full parts first avoids those that hold
    few shingles or none and so would agree by chance.
    """
    edges = size_bands(percent)
    band = int(np.searchsorted(edges, len(shingles), side="right")) - 1
    keys = []
    for join in (band, band + 1):
        differ = most_different(edges[join + 1] - 1, percent)
        if not differ or not len(shingles):
            continue  # similar sets are equal
        n = differ + 1 + max(1, differ // 6)
        part = (shingles % np.uint64(n)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        count = np.bincount(part, minlength=n)
        parity = np.zeros(n, dtype=np.uint64)
        full = np.flatnonzero(count)
        parity[full] = np.bitwise_xor.reduceat(shingles[order], np.concatenate(([0], np.cumsum(count[full])[:-1])))
        key = mixed(parity + np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(join))
        keys.append(key[np.lexsort((key, -count))[:differ + 1]])
    return np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64)


def sketch_bits(shingles: np.ndarray, percent: int) -> np.ndarray:
    """A parity sketch with eight bits or more for each shingle that can differ; each shingle flips one bit."""
    words = 1
    while words * 64 < 8 * most_different(len(shingles), percent):
        words *= 2
    flips = np.bincount((shingles >> np.uint64(20)).astype(np.int64) & (words * 64 - 1), minlength=words * 64)
    return np.packbits(flips & 1, bitorder="little").view(np.uint64)


def _stacked(sketches: list[bytes], words: int) -> np.ndarray:
    """Sketches as rows of ``words`` numbers.  The halves of a longer one are folded by XOR, which keeps parities."""
    out = np.empty((len(sketches), words), dtype=np.uint64)
    for i, sketch in enumerate(sketches):
        out[i] = np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, words), axis=0)
    return out


def close_pairs(left: list[dict], right: list[dict], percent: int) -> list[tuple[int, int]]:
    """Pairs from two blocks that are not connected yet and that sizes and sketches allow to be similar."""
    words = min(len(m["bits"]) for m in (*left, *right)) // 8
    a, b = _stacked([m["bits"] for m in left], words), _stacked([m["bits"] for m in right], words)
    sizes = np.array([m["n_shingles"] for m in right])
    ids, groups = np.array([m["id"] for m in right]), np.array([m["component"] for m in right])
    out = []
    for member, sketch in zip(left, a):
        n = member["n_shingles"]
        distance = np.bitwise_count(b ^ sketch).sum(axis=1, dtype=np.int64)
        near = ((100 + percent) * distance <= (100 - percent) * (sizes + n)) & (groups != member["component"])
        near &= 100 * np.minimum(sizes, n) >= percent * np.maximum(sizes, n)
        out += [(member["id"], int(i)) for i in ids[near]]
    return out


def near_members(left: list[dict], right: list[dict], percent: int) -> list[tuple[int, int]]:
    """Members of two blocks, with their components, that may be similar to one in the other block.

    Members that share one of their ``larger`` groups are compared there.
    """
    members = {m["id"]: (m["component"], set(m["larger"])) for m in (*left, *right)}
    near = set()
    for a, b in close_pairs(left, right, percent):
        if members[a][1].isdisjoint(members[b][1]):
            near |= {a, b}
    return [(i, members[i][0]) for i in sorted(near)]


def connecting_links(left: list[dict], right: list[dict], percent: int) -> list[tuple[int, int]]:
    """Links between two blocks whose members carry their whole ``shingles``, without those that connect nothing new.

    At most as many as there are components in the blocks.
    """
    members = {m["id"]: m for m in (*left, *right)}
    sets = {}
    joined = {m["component"]: m["component"] for m in members.values()}

    def root(component: int) -> int:
        while joined[component] != component:
            joined[component] = component = joined[joined[component]]
        return component

    def shingles(i: int) -> np.ndarray:
        if i not in sets:
            sets[i] = np.frombuffer(members[i]["shingles"], np.uint64)
        return sets[i]

    out = []
    for a, b in close_pairs(left, right, percent):
        one, other = root(members[a]["component"]), root(members[b]["component"])
        if one != other and similar_sets(shingles(a), shingles(b), percent):
            joined[one] = other
            out.append((a, b))
    return out


def similar_sets(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets of shingles have ``percent`` per cent of all in common."""
    both = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _sketch_column(words: int, percent: int):
    @F.arrow_udf(SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, hashes, bits = [], [], []
        for t in texts:
            s = shingle_set(t.as_py(), words)
            sizes.append(len(s))
            hashes.append(mixed(np.array([np.bitwise_xor.reduce(mixed(s)) + np.uint64(len(s))], np.uint64)).view(np.int64)[0])
            bits.append(sketch_bits(s, percent).tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64()), pa.array(bits, pa.binary())],
            names=["n_shingles", "set_hash", "bits"])

    return sketch.asNondeterministic()


def _parts_column(words: int, percent: int):
    @F.arrow_udf("array<bigint>")
    def parts(texts: pa.Array) -> pa.Array:
        found = [sketch_parts(shingle_set(t.as_py(), words), percent).view(np.int64) for t in texts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found) if found else np.zeros(0, np.int64)))

    return parts.asNondeterministic()


def _set_column(words: int):
    @F.arrow_udf("binary")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), words).tobytes() for t in texts], pa.binary())

    return shingles.asNondeterministic()


def _pairs_column(find, percent: int):
    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def close(left: pa.Array, right: pa.Array) -> pa.Array:
        found = [[{"a": a, "b": b} for a, b in find(x.as_py(), y.as_py(), percent)] for x, y in zip(left, right)]
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return close


def _similar_column(percent: int):
    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([similar_sets(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent)
                         for x, y in zip(left, right)], pa.bool_())

    return similar


def similar_pairs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose whole shingle sets are similar; ``texts`` has ``id`` and ``text``."""
    pairs = stage(pairs.distinct(), "pairs")
    wanted = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    sets = stage(texts.join(bounded_broadcast(wanted, None), "id", "left_semi")
                 .select("id", _set_column(words)("text").alias("shingles")), "shingle-sets")
    return (pairs.join(sets.withColumnsRenamed({"id": "a", "shingles": "left"}), "a")
            .join(sets.withColumnsRenamed({"id": "b", "shingles": "right"}), "b")
            .filter(_similar_column(percent)("left", "right")).select("a", "b"))


def shared_parts(parts: DataFrame) -> DataFrame:
    """The rows of ``parts`` (``id``, ``part``) whose part several ids have, staged.

    Near copies share many parts.  Of parts with the same ids only one is kept,
    since the others would bring the same pairs together again.  All rows are
    shuffled once; what follows works on shared parts only.
    """
    same = Window.partitionBy("part")
    ids = F.struct(F.count(F.lit(1)).over(same), F.min("id").over(same), F.max("id").over(same),
                   F.bit_xor(F.xxhash64("id")).over(same), F.bit_xor(F.xxhash64("id", F.lit(1))).over(same))
    shared = stage(parts.select("id", "part", ids.alias("ids")).filter("ids.col2 < ids.col3"), "shared-parts")
    first = shared.groupBy("ids").agg(F.min("part").alias("part")).select("part")
    return stage(shared.join(first, "part", "left_semi").select("id", "part"), "distinct-parts")


def _labelled(members: DataFrame, found: DataFrame | None) -> DataFrame:
    """``members`` with the component of each id, which is the id itself where it has no link yet."""
    if found is None:
        return members.withColumn("component", F.col("id"))
    return members.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _pairs_with_pivots(members: DataFrame, turn: int) -> DataFrame:
    """For each id one candidate: of the members drawn from its groups, the one that shares most parts with it."""
    draw = F.xxhash64("id", F.lit(turn)) if turn else F.col("id")
    pivots = members.groupBy("part").agg(F.min(F.struct(draw.alias("draw"), "id", "component")).alias("p")).select(
        "part", F.col("p.id").alias("pivot"), F.col("p.component").alias("pivot_component"))
    return (members.join(pivots, "part").filter("component <> pivot_component").groupBy("id", "pivot")
            .agg(F.count(F.lit(1)).alias("n")).groupBy("id").agg(F.max(F.struct("n", "pivot"))["pivot"].alias("b"))
            .withColumnRenamed("id", "a"))


def _allowed_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` that sizes and bit sketches allow to be similar, so that few whole sets are needed."""
    ends = sketches.select("id", F.array(F.struct("id", F.col("id").alias("component"), "n_shingles", "bits")).alias("end"))
    return (pairs.join(ends.withColumnsRenamed({"id": "a", "end": "left"}), "a")
            .join(ends.withColumnsRenamed({"id": "b", "end": "right"}), "b")
            .select(F.explode(_pairs_column(close_pairs, percent)("left", "right")).alias("pair")).select("pair.*"))


def _found_in_blocks(members: DataFrame, sketches: DataFrame, find, percent: int, size: str | None = None,
                     block: int = BLOCK) -> DataFrame:
    """What ``find`` returns for the members of each group that aren't connected: ``part``, ``a`` and ``b``.

    Members outside the group's largest component are compared with all, in
    blocks whose size doesn't depend on the group's: ``block`` members, or
    as many as have that sum of the column ``size``.
    """
    groups = (members.groupBy("part", "component").agg((F.sum(size) if size else F.count(F.lit(1))).alias("n")).groupBy("part")
              .agg(F.sum("n").alias("n"), F.max(F.struct("n", "component"))["component"].alias("main"),
                   F.count(F.lit(1)).alias("k")).filter("k > 1"))
    about = [c for c in sketches.columns if c not in members.columns]
    blocks = stage(
        members.join(groups, "part").join(sketches.select("id", *about), "id")
        .withColumn("inner", F.col("component") == F.col("main"))
        .withColumn("block", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / block)))
        .groupBy("part", "inner", "block")
        .agg(F.collect_list(F.struct(*[c for c in members.columns if c != "part"], *about)).alias("members")), "blocks")
    left = blocks.filter("not inner").select("part", F.col("block").alias("left_block"), F.col("members").alias("left"))
    return (left.join(blocks.withColumnRenamed("members", "right"), "part").filter("inner or block >= left_block")
            .select("part", F.explode(_pairs_column(find, percent)("left", "right")).alias("pair")).select("part", "pair.*"))


def links_in_blocks(members: DataFrame, sets: DataFrame, percent: int, size: str | None = None, block: int = BLOCK) -> DataFrame:
    """Links that connect what is still apart in each group; ``sets`` has whole ``shingles`` beside the sketches."""
    return _found_in_blocks(members, sets, connecting_links, percent, size, block).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _with_larger_groups(members: DataFrame) -> DataFrame:
    """``members`` of groups that aren't connected, with those of their largest groups that are ``larger`` than this one."""
    groups = members.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"),
                                         F.max("component").alias("high")).filter("low < high").select("part", "n")
    by_size = Window.partitionBy("id").orderBy(F.desc("n"), "part")
    ranked = members.join(groups, "part").withColumn("nth", F.row_number().over(by_size))
    larger = F.collect_list(F.when(F.col("nth") <= LARGEST_GROUPS, F.col("part"))).over(
        by_size.rowsBetween(Window.unboundedPreceding, -1))
    return stage(ranked.select("id", "part", "component", larger.alias("larger")), "larger-groups")


def _remaining_links(members: DataFrame, sketches: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between members of one group that connect what the rounds before have left apart.

    Sketches tell which members may still be similar to others; whole sets are made of these only.
    """
    near = stage(_found_in_blocks(_with_larger_groups(members), sketches, near_members, percent).select(
        "part", F.col("a").alias("id"), F.col("b").alias("component")).distinct(), "near-members")
    wanted = near.select("id").distinct()
    sets = stage(texts.join(bounded_broadcast(wanted, None), "id", "left_semi")
                 .select("id", _set_column(words)("text").alias("shingles")).join(sketches, "id"), "shingle-sets")
    return links_in_blocks(near.join(sets.select("id", "n_shingles"), "id"), sets, percent, "n_shingles", BLOCK_SHINGLES)


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                   percent: int = SIMILARITY) -> DataFrame:
    """Find the groups of documents that are connected by links.

    Words are runs of characters other than blanks, with A-Z in lower case.  A
    document's set holds its distinct runs of ``words`` words, or all its words
    as one run if it has fewer.  Two documents are linked when their sets have
    at least ``percent`` per cent of all their shingles in common.  A null or
    empty text has an empty set and no links.

    Returns one row per input row: ``key``, ``n_shingles`` and
    ``component_id``, the smallest key that can be reached by links.  Keys must
    be whole numbers that tell the rows apart; rows with a null key are not
    linked and have a null ``component_id``.
    """
    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    sketches = stage(texts.select("id", _sketch_column(words, percent)("text").alias("s")).select("id", "s.*"), "sketches")
    # One document stands for all that have the same set.
    whole = sketches.filter("n_shingles > 0 and id is not null").select("id", "n_shingles", "set_hash")
    sets = stage(whole.groupBy("set_hash", "n_shingles").agg(F.min("id").alias("first_id"),
                                                             F.count(F.lit(1)).alias("n_equal")), "equal-sets")
    first_ids = bounded_broadcast(sets.select(F.col("first_id").alias("id")), None)
    firsts = sketches.join(first_ids, "id", "left_semi")
    # Parts take as much room as the texts, so they are made on their way to the shuffle and never stored.
    parts = texts.join(first_ids, "id", "left_semi").select("id", _parts_column(words, percent)("text").alias("parts"))
    members = shared_parts(parts.select("id", F.explode("parts").alias("part")))

    links = found = None
    for turn in range(PIVOT_ROUNDS + 1):
        apart = _labelled(members, found)
        bits = firsts.select("id", "n_shingles", "bits")
        if turn < PIVOT_ROUNDS:
            new = similar_pairs(_allowed_pairs(_pairs_with_pivots(apart, turn), bits, percent), texts, words, percent)
        else:
            new = _remaining_links(apart, bits, texts, words, percent)
        new = stage(new, "links")
        links = new if links is None else links.unionByName(new)
        found = stage(components(links), "components")

    reached = _labelled(sets.withColumnRenamed("first_id", "id"), found).select(
        "set_hash", "n_shingles", F.col("component").alias("component_id"), "n_equal")
    reached = reached.withColumn("same_set", F.struct("set_hash", "n_shingles")).select("same_set", "component_id", "n_equal")
    linked = join_groups(whole.withColumn("same_set", F.struct("set_hash", "n_shingles")), reached, "same_set", "n_equal",
                         whole.count())
    alone = sketches.filter("n_shingles = 0 or id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return linked.select("id", "n_shingles", "component_id").unionByName(alone).withColumnRenamed("id", key)


def drop_similar(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS, percent: int = SIMILARITY) -> DataFrame:
    """One row of each group that :func:`similar_groups` finds, the first; columns unchanged.

    Rows are told apart by their position, so keys may be null or repeated.
    """
    rows, row = numbered(docs)
    groups = similar_groups(rows, row, text, words, percent)
    return rows.join(groups.filter(F.col(row) == F.col("component_id")).select(row), row, "left_semi").select(*docs.columns)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the table ``documents`` by links of 90 per cent of all three-word shingles."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=90)
