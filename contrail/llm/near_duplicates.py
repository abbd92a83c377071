"""Near-duplicate documents by an LSH forest, with every link confirmed on full shingle sets.

A document's set holds the distinct runs of five words, lower-cased in A-Z; a
shorter document is one shingle, and one without words has none and is linked
with nothing.  Documents whose sets overlap enough are linked, and a component
is everything that links connect.

Documents with equal sets form a class and go on as one.  The forest has
several trees, each an order of all classes by its own run of min-hashes, so
that classes with long common prefixes stand side by side:

1. Each class is compared with its nearest neighbours in every order, as long
   as they share the first few hashes.  In a small region of an order that is
   everyone.
2. A crowded region goes deeper: what shares still more hashes with more than
   its neighbours belongs to a crowd.  The members of a crowd are compared in
   blocks, whose exact overlaps one task works out at once, and which give a
   component for each member instead of pairs.
3. The other candidates are confirmed on their full sets, and all links joined
   to components.

With 16 orders, two sets at the similarity limit of 0.85 miss all common
regions of 4 hashes about once in 100,000 times, and those of a crowd, which
share 6 hashes, once in 2,000.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from contrail.llm.components import connected_components
from contrail.llm.workspace import Workspace, send_package

#: Size of the map that keeps most unwanted texts out of a shuffle: 8 MB, whatever the corpus.
_FILTER_BITS = 1 << 26


@dataclass(frozen=True)
class ForestParams:
    """Shingles of ``words`` words, linked from ``min_percent`` percent of overlap.  The forest has ``trees``
    orders of ``depth`` hashes; regions share ``region_depth`` of them, crowds ``crowd_depth``, and ``neighbours`` are
    compared on each side.  A crowd's blocks hold about ``block_members`` classes and ``block_shingles`` shingles."""

    words: int = 5
    min_percent: int = 85
    trees: int = 16
    depth: int = 6
    region_depth: int = 4
    crowd_depth: int = 6
    neighbours: int = 3
    block_members: int = 768
    block_shingles: int = 1 << 19


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word runs."""
    hashes = np.array([xxh64_intdigest(w) for w in (text or "").encode("utf-8", "replace").lower().split()], np.uint64)
    if len(hashes) == 0:
        return hashes
    runs = max(len(hashes) - words + 1, 1)
    mixed = np.full(runs, min(len(hashes), words), np.uint64)
    for k in range(min(words, len(hashes))):
        mixed = (mixed ^ hashes[k:k + runs]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.random.default_rng(7).integers(0, 1 << 64, (2, count), np.uint64)
    return numbers[0] | np.uint64(1), numbers[1]


def signature(hashes: np.ndarray, functions: tuple[np.ndarray, np.ndarray]) -> bytes:
    """The least value of each hash function over a set, as 32-bit integers."""
    factor, shift = functions
    least = np.full(len(factor), np.uint64(0xFFFFFFFFFFFFFFFF))
    for at in range(0, len(hashes), 256):
        np.minimum(least, (hashes[at:at + 256, None] * factor + shift).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(">u4").tobytes()


def _sketch(params: ForestParams):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        functions = _hash_functions(params.trees * params.depth)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part, sizes, keys, signs = batch.slice(at, 1024), [], [], []
                for text in part.column("text").to_pylist():
                    found = shingles(text, params.words)
                    sizes.append(len(found))
                    keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                    signs.append(signature(found, functions) if len(found) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signs, pa.binary())],
                    ["doc_id", "n_shingles", "set_key", "signature"],
                )

    return sketch


def _neighbours(params: ForestParams):
    """From rows sorted by (tree, hashes): pairs of near neighbours, and the members of regions too crowded for that."""
    reach = params.neighbours

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last rows so far, which the next batch's first rows are compared with
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes = np.frombuffer(b"".join(batch.column("hashes").to_pylist()), ">u4").reshape(batch.num_rows, -1)
            region = np.column_stack([batch.column("tree").to_numpy(), hashes[:, :params.crowd_depth]]).astype(np.int64)
            rows = (region, batch.column("id").to_numpy(), batch.column("size").to_numpy())
            new = 0 if held is None else len(held[1])
            region, ids, sizes = rows if held is None else tuple(np.concatenate(x) for x in zip(held, rows, strict=True))
            a, b, crowded = [], [], np.zeros(len(ids), bool)
            for step in range(1, reach + 2):
                later = np.arange(max(step, new), len(ids))
                shared = params.region_depth if step <= reach else params.crowd_depth
                later = later[(region[later, :shared + 1] == region[later - step, :shared + 1]).all(axis=1)]
                if step > reach:
                    crowded[later] = crowded[later - step] = True
                    break
                near = 100 * np.minimum(sizes[later], sizes[later - step]) >= params.min_percent * np.maximum(sizes[later], sizes[later - step])
                a.append(ids[later[near] - step])
                b.append(ids[later[near]])
            left, right = np.concatenate(a), np.concatenate(b)
            crowd = np.flatnonzero(crowded)
            keys = [hashlib.blake2b(r.tobytes(), digest_size=8).digest() for r in region[crowd]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([left, ids[crowd]])), pa.array(np.concatenate([right, ids[crowd]])), pa.array([None] * len(left) + keys, pa.binary())],
                ["a", "b", "region"],
            )
            held = (region[-reach - 1:], ids[-reach - 1:], sizes[-reach - 1:])

    return pairs


def _mostly_wanted(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts of all ``wanted`` ids and of few others, told apart before any text is shuffled.

    The ids set bits in a map of ``_FILTER_BITS``, whose pages of 4 KB are
    broadcast.  The fuller the map, the more other texts pass.
    """
    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(_FILTER_BITS))

    pages = wanted.select(slot("wanted").alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("page"))
    pages = pages.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    position = F.bitmap_bit_position(slot("doc_id"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    is_set = F.getbit(byte, (position % 8).cast("int")) == 1
    return texts.join(F.broadcast(pages), (F.bitmap_bucket_number(slot("doc_id")) == F.col("page")) & is_set, "left_semi")


def _full_sets(documents: DataFrame, wanted: DataFrame, params: ForestParams) -> DataFrame:
    """The shingle sets (id, shingles) of the ``wanted`` ids."""
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                found = [shingles(x, params.words).view(np.int64) for x in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    texts = _mostly_wanted(documents.select("doc_id", "text"), wanted).join(wanted, F.col("doc_id") == F.col("wanted"), "left_semi")
    return texts.mapInArrow(full_sets, "id long, shingles array<long>")


def _linked_pairs(pairs: DataFrame, sets: DataFrame, params: ForestParams) -> DataFrame:
    """The pairs (a, b) whose full sets overlap enough."""
    joined = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
    joined = joined.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    common = F.size(F.array_intersect("left", "right"))
    sized = joined.select("a", "b", common.alias("common"), (F.size("left") + F.size("right")).alias("sizes"))
    return sized.where(100 * F.col("common") >= params.min_percent * (F.col("sizes") - F.col("common"))).select("a", "b")


def linked_in_block(ids: np.ndarray, sets: pa.ListArray, min_percent: int) -> np.ndarray:
    """For each set, the smallest id that links within the block connect it with."""
    order = np.argsort(ids, kind="stable")
    ids, sets = ids[order], sets.take(pa.array(order))
    sizes = sets.value_lengths().to_numpy()
    _, shingle, holders = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(ids)), sizes)
    # Only shingles that several sets hold can be common; they are counted some thousand at a time.
    shared = holders > 1
    number = np.cumsum(shared) - 1
    owner, shingle = owner[shared[shingle]], number[shingle[shared[shingle]]]
    by_shingle = np.argsort(shingle, kind="stable")
    owner, shingle = owner[by_shingle], shingle[by_shingle]
    common = np.zeros((len(ids), len(ids)), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(shingle, (first, first + 4096))
        holds = np.zeros((len(ids), 4096), np.float32)
        holds[owner[a:b], shingle[a:b] - first] = 1
        common += holds @ holds.T
    linked = 100 * common.astype(np.int64) >= min_percent * (sizes[:, None] + sizes - common.astype(np.int64))
    np.fill_diagonal(linked, True)
    lowest = np.arange(len(ids))
    while True:
        reached = np.where(linked, lowest, len(ids)).min(axis=1)
        reached = reached[reached]
        if (reached == lowest).all():
            break
        lowest = reached
    found = np.empty_like(ids)
    found[order] = ids[lowest]
    return found


def _linked_in_crowds(members: DataFrame, sets: DataFrame, params: ForestParams) -> DataFrame:
    """Links (a, b) between the members (id, size, crowd) of each crowd, every two of which meet in some block."""
    def link(rows: pa.Table) -> pa.Table:
        ids = rows.column("id").to_numpy()
        low = linked_in_block(ids, rows.column("shingles").combine_chunks(), params.min_percent)
        return pa.table({"a": low[low < ids], "b": ids[low < ids]})

    parts = F.greatest(F.ceil(F.count("*") / params.block_members), F.ceil(F.sum("size") / params.block_shingles))
    crowds = members.groupBy(F.col("crowd").alias("of")).agg(parts.cast("int").alias("parts"))
    dealt = members.join(crowds, F.col("crowd") == F.col("of")).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    # Parts meet in pairs, so a member goes to as many blocks as its crowd has parts.
    met = dealt.select("id", "crowd", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    blocks = met.join(sets, "id").groupBy("crowd", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    return blocks.applyInArrow(link, "a long, b long")


def near_duplicates(documents: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """Components of near-duplicate documents: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id of the component and ``kept`` marks
    that document.  Rows without an id are linked with nothing and kept; rows
    that share an id count as one document with several texts.
    """
    work = Workspace(documents.sparkSession)
    send_package(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = work.keep(texts.mapInArrow(_sketch(params), "doc_id long, n_shingles long, set_key binary, signature binary"), "sketches")
    first = F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first")
    classes = work.keep(sketches.where("doc_id IS NOT NULL AND set_key IS NOT NULL").groupBy("set_key").agg(first).select("set_key", "first.*"), "classes")

    trees = F.explode(F.sequence(F.lit(0), F.lit(params.trees - 1))).alias("tree")
    width = 4 * params.depth
    forest = classes.select(trees, "signature", F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"))
    forest = forest.select("tree", F.expr(f"substring(signature, tree * {width} + 1, {width})").alias("hashes"), "id", "size")
    ordered = forest.repartitionByRange("tree", "hashes", "id").sortWithinPartitions("tree", "hashes", "id")
    found = work.keep(ordered.mapInArrow(_neighbours(params), "a long, b long, region binary"), "found")
    regions = found.where("region IS NOT NULL").select("region", F.col("a").alias("id")).distinct()
    nearest = regions.groupBy(F.col("region").alias("same")).agg(F.min("id").alias("least"))
    together = regions.join(nearest, F.col("region") == F.col("same")).select(F.col("id").alias("a"), F.col("least").alias("b"))
    crowds = connected_components(together, work, "crowd")
    crowds = crowds.unionByName(crowds.select(F.col("component").alias("node"), "component").distinct())
    sizes = classes.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"))
    members = work.keep(sizes.join(crowds, F.col("id") == F.col("node")).select("id", "size", F.col("component").alias("crowd")), "members")

    pairs = found.where("region IS NULL AND a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(members.select(F.col("id").alias(end), F.col("crowd").alias(f"crowd_{end}")), end, "left")
    pairs = work.keep(pairs.where("crowd_a IS NULL OR crowd_b IS NULL OR crowd_a <> crowd_b").select("a", "b"), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("wanted")).unionByName(members.select(F.col("id").alias("wanted"))).distinct()
    wanted = work.keep(wanted, "wanted")
    sets = work.keep(_full_sets(texts, wanted, params), "sets")
    links = work.keep(_linked_pairs(pairs, sets, params).unionByName(_linked_in_crowds(members, sets, params)), "links")
    components = connected_components(links, work, "component")
    for name in ("found", "sets", "pairs"):
        work.drop(name)

    named = classes.select(F.col("set_key").alias("key"), F.col("doc_id").alias("class_id"))
    named = named.join(components, F.col("class_id") == F.col("node"), "left").select("key", F.coalesce("component", "class_id").alias("of_class"))
    rows = sketches.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("set_key")).alias("set_key"))
    rows = rows.join(named, F.col("set_key") == F.col("key"), "left").withColumn("component_id", F.coalesce("of_class", "doc_id"))
    return rows.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _shared_ids_apart(documents: DataFrame, work: Workspace) -> DataFrame:
    """``documents`` as (node, row): rows under a shared id get a node for each text, all others their own id.

    Nodes of shared ids come after all ids, if there is room.  Of rows with equal id and text one is returned.
    """
    every = documents.select(F.col("doc_id").cast("long").alias("node"), F.struct("*").alias("row"))
    shared = work.keep(every.where("node IS NOT NULL").groupBy(F.col("node").alias("shared")).count().where("count > 1").select("shared"), "shared-ids")
    if shared.isEmpty():
        return every
    same = F.col("node") == F.col("shared")
    texts = every.join(shared, same, "left_semi").withColumn("text", F.col("row.text")).dropDuplicates(["node", "text"])
    last = every.agg(F.max("node")).first()[0]
    # Where ids reach the end of their range, they are spread over all of it, and so are the nodes.
    after = F.coalesce(F.try_add(F.lit(last), F.monotonically_increasing_id() + 1), F.xxhash64("node", "text"))
    texts = work.keep(texts.select(after.alias("node"), "row"), "shared-id-texts")
    return every.join(shared, same, "left_anti").unionByName(texts)


def one_of_each(documents: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """The rows of ``documents`` that are the first of their component, all columns as they were.

    Rows that share an id and a text are one document, of which one row stays.
    Different texts under one id are judged apart, and give way to documents
    whose id is their own, unless ids reach the end of their range.
    """
    rows = _shared_ids_apart(documents, Workspace(documents.sparkSession))
    dropped = near_duplicates(rows.select(F.col("node").alias("doc_id"), "row.text"), params).where("NOT kept").select(F.col("doc_id").alias("dropped_id"))
    return rows.join(dropped, F.col("node") == F.col("dropped_id"), "left_anti").select("row.*")
