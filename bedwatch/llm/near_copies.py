"""Near duplicates by ProbMinHash signatures, banding and verification."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from bedwatch.llm.components import connected_components
from bedwatch.llm.shared import NO_ID, attach, staged
from bedwatch.llm.word_hashes import Words, hash_words, mix, shingles
from bedwatch.llm.word_ids import binary_rows, ranges, slices

SHINGLE, SIMILARITY = 5, 0.8
REGISTERS, BANDS = 128, 32
#: At a similarity of 0.8, signatures estimate it with a standard error of
#: 0.035; pairs that seem less similar by five of these are not compared.
LEAST_ESTIMATE = SIMILARITY - 0.18
CELL_BITS = 18
#: Keeps limits on counts of shingles from being missed by a rounding error.
ROUNDING = 1e-6


def text_shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Different shingles of each text, and its row.

    A text of fewer words than a shingle has one, of all its words.
    """
    hashes, first = shingles(words, SHINGLE)
    row = np.searchsorted(words.bounds, first, "right") - 1
    sizes = np.diff(words.bounds)
    for size in range(1, SHINGLE):
        short = np.flatnonzero(sizes == size)
        if len(short):
            more, first = shingles(words, size)
            at = np.searchsorted(first, words.bounds[short])
            hashes, row = np.concatenate([hashes, more[at]]), np.concatenate([row, short])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.flatnonzero(np.concatenate(
        [np.ones(min(len(row), 1), bool), (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])]))
    return hashes[new], row[new]


def signatures(elements: np.ndarray, row: np.ndarray, weights: np.ndarray, n_rows: int) -> np.ndarray:
    """ProbMinHash: for each row, ``REGISTERS`` of its elements.

    Each element is a Poisson process whose rate is its weight. Every arrival
    goes to a random register, which keeps the element that came first. Two
    rows agree in a register with the probability Jaccard similarity of their
    weighted elements. An element stops as soon as its next arrival would be
    later than what all registers of its row already hold.
    """
    first = np.full(n_rows * REGISTERS, np.inf)
    holder = np.zeros(n_rows * REGISTERS, np.uint64)
    time, latest = np.zeros(len(elements)), np.full(n_rows, np.inf)
    step = 0
    while len(elements):
        step += 1
        draw = mix(elements + np.uint64(step * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2 ** 53) / weights
        slot = row * REGISTERS + (draw & np.uint64(REGISTERS - 1)).astype(np.int64)
        early = time < latest[row]
        elements, row, weights, time, slot = (a[early] for a in (elements, row, weights, time, slot))
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        holder[slot[won]] = elements[won]
        rows = row[np.flatnonzero(np.diff(row, prepend=-1))]
        latest[rows] = first.reshape(n_rows, REGISTERS)[rows].max(axis=1)
        going = time < latest[row]
        elements, row, weights, time = (a[going] for a in (elements, row, weights, time))
    return holder.reshape(n_rows, REGISTERS)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text: a digest of its words, its signature and its band keys."""
    band = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        for part in slices(batch, size=4_000_000):
            words = hash_words(part.column("text"))
            elements, row = text_shingles(words)
            held = signatures(elements, row, np.ones(len(elements)), part.num_rows)
            keys = np.broadcast_to(band, (part.num_rows, BANDS))
            for i in range(REGISTERS // BANDS):
                keys = mix(keys + held[:, i * BANDS:(i + 1) * BANDS])
            digests = [hashlib.blake2b(words.hashes[a:b].tobytes(), digest_size=16).digest() if b > a else None
                       for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("version"), pa.array(digests, pa.binary()),
                binary_rows(held.astype(np.uint8).ravel(), np.full(part.num_rows, REGISTERS)),
                pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * BANDS,
                                         pa.array(keys.ravel().view(np.int64)))],
                ["doc_id", "version", "node", "signature", "bands"])


def _estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose signatures agree often enough."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, REGISTERS)
                for c in ("signature_u", "signature_v"))
        near = pa.array((a == b).mean(axis=1) >= LEAST_ESTIMATE)
        yield batch.select(["u", "v", "reach"]).filter(near)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            elements, row = text_shingles(hash_words(part.column("text")))
            offsets = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), pa.ListArray.from_arrays(offsets, pa.array(elements.view(np.int64)))],
                ["node", "shingles"])


def _hub_pairs(members: DataFrame, reach: DataFrame) -> DataFrame:
    """Each text ``u`` of a bucket with the hub ``v`` of that bucket and the
    hub's reach. The hub is the text whose buckets hold most texts over all
    bands, which is the one that the others were made from."""
    hubs = (members.join(reach, "node").groupBy("key").agg(F.max(F.struct("reach", "node")).alias("hub"))
            .select("key", F.col("hub.node").alias("v"), "hub.reach"))
    met = attach(members.select("key", F.col("node").alias("u")), hubs, "key", "u")
    return met.where(F.col("u") != F.col("v")).select("u", "v", "reach").distinct()


def _around_hubs(hub_links: DataFrame) -> DataFrame:
    """For each text with a link to a hub, the one of largest reach. A hub
    that links to a larger one hands its texts on to it."""
    largest = staged(hub_links.groupBy(F.col("u").alias("node")).agg(F.max(F.struct("reach", "v")).alias("hub"))
                     .select("node", F.col("hub.v").alias("hub")), "hubs")
    onward = attach(largest, largest.select(F.col("node").alias("hub"), F.col("hub").alias("next")), "hub", "node")
    return (largest.join(onward.select("node", "next"), "node", "left")
            .select("node", F.coalesce("next", "hub").alias("component")))


def _open_texts(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Texts of buckets that ``groups`` leaves in several components. In a
    bucket of two, one is the hub that the other has met."""
    placed = members.where(F.col("size") > 2).join(groups, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component"))
    mixed = (placed.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b"))
             .where(F.col("a") != F.col("b")).select("key"))
    return placed.join(mixed, "key", "left_semi").select("node", "component").distinct()


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _cell_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall into each of 2 ** ``CELL_BITS``
    cells, which tells common shingles from rare ones in bounded memory."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            totals += np.bincount(_cell(batch.column("shingles").flatten().to_numpy()), minlength=len(totals))
        there = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(totals[there])], ["cell", "times"])

    found = (sets.select("shingles").mapInArrow(count, "cell long, times long")
             .groupBy("cell").agg(F.sum("times").alias("times")).toArrow())
    totals = np.zeros(1 << CELL_BITS, np.int64)
    totals[found.column("cell").to_numpy()] = found.column("times").to_numpy()
    return totals


def _rarest_shingles(sets: DataFrame) -> DataFrame:
    """The rarest shingles of each text, with their place in the order from
    rare to common and the number of all its shingles.

    Texts that are similar enough share one of these: without them, too few
    are left. That holds for any order that is the same for all texts.
    """
    counts = sets.sparkSession.sparkContext.broadcast(_cell_counts(sets))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle = batch.column("shingles").flatten().to_numpy()
            sizes = np.diff(batch.column("shingles").offsets.to_numpy())
            row = np.repeat(np.arange(len(sizes)), sizes)
            shingle = shingle[np.lexsort((shingle, counts.value[_cell(shingle)], row))]
            place = ranges(np.zeros(len(sizes), np.int64), sizes)
            first = np.flatnonzero(place <= sizes[row] - np.ceil(SIMILARITY * sizes[row] - ROUNDING))
            row = row[first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(pa.array(row)), batch.column("component").take(pa.array(row)),
                 pa.array(shingle[first]), pa.array(place[first], pa.int32()), pa.array(sizes[row], pa.int32())],
                ["node", "component", "shingle", "place", "size"])

    return sets.select("node", "component", "shingles").mapInArrow(
        cut, "node binary, component binary, shingle long, place int, size int")


def _remaining_pairs(sets: DataFrame) -> DataFrame:
    """All pairs of texts of different components that can be similar enough.

    They share one of their rarest shingles, and from there on both have as
    many shingles as they must have in common. The smaller text of a pair has
    it early enough for a text of its own size. Most texts with a shingle may
    be of one component; these meet the others but not each other.
    """
    rare = staged(_rarest_shingles(sets), "rare-shingles")
    largest = (rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("shingle").agg(F.max(F.struct("n", "component")).alias("most"), F.count(F.lit(1)).alias("parts"))
               .where(F.col("parts") > 1).select("shingle", F.col("most.component").alias("largest")))
    rare = staged(attach(rare, largest, "shingle", "node")
                  .withColumn("inside", F.col("component") == F.col("largest")).drop("largest"), "shared-shingles")
    share = SIMILARITY / (1 + SIMILARITY)  # of both sizes, that similar texts have in common
    early = rare.where(F.col("size") - F.col("place") >= 2 * share * F.col("size") - ROUNDING)
    meets = F.when(F.col("inside"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    small = early.select("shingle", F.explode(meets).alias("inside"), *[
        F.col(c).alias(f"{c}_v") for c in ("node", "component", "place", "size")])
    left = F.least(F.col("size") - F.col("place"), F.col("size_v") - F.col("place_v"))
    pairs = rare.join(small, ["shingle", "inside"]).where(
        (F.col("component") != F.col("component_v")) & (F.struct("size", "node") > F.struct("size_v", "node_v"))
        & (left >= share * (F.col("size") + F.col("size_v")) - ROUNDING))
    return pairs.select(F.col("node").alias("u"), F.col("node_v").alias("v"),
                        F.lit(0).cast("long").alias("reach")).distinct()


def _links(pairs: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose signatures look alike and whose shingle sets are
    similar enough."""
    for side in ("u", "v"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("signature").alias(f"signature_{side}")), side)
    pairs = staged(pairs.mapInArrow(_estimate, "u binary, v binary, reach long"), "pairs")
    for side in ("u", "v"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    common = F.size(F.array_intersect("set_u", "set_v"))
    return pairs.where(common >= SIMILARITY * (F.size("set_u") + F.size("set_v") - common)).select("u", "v", "reach")


def near_copies(docs: DataFrame) -> DataFrame:
    """Group documents that share at least 0.8 of their five-word shingles.

    Texts with the same words are one node. Nodes get ProbMinHash signatures
    of their different shingles, all of weight 1, so that these estimate the
    similarity that is verified in the end. Nodes that agree in all
    registers of one of 32 bands share a bucket. Each first meets the hub of
    its buckets. Texts of a bucket that links to hubs leave apart are then
    joined on their rarest shingles, which finds all similar pairs among them.
    Pairs whose signatures look alike are verified on their full shingle sets.
    Verified links are joined to groups, which name the smallest id in them.

    Returns for each row ``doc_id``, ``version`` (a hash of the text),
    ``group_id``, ``group_size`` (rows) and ``kept``, true for one text of the
    group: that of the smallest id, and of these the one with the smallest
    hash. Rows that repeat both share the verdict. A text without words is a
    group by itself. A null id is larger than all others; if a group has no
    other, its ``group_id`` is null.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    signed = staged(docs.mapInArrow(
        _sign, "doc_id long, version long, node binary, signature binary, bands array<bigint>"), "signatures")
    a_doc = F.coalesce("doc_id", F.lit(NO_ID)).alias("id")
    place = F.struct(F.isnull("doc_id").alias("no_id"), a_doc, "version")
    rows = signed.select("doc_id", "version", "node").where(F.col("node").isNotNull())
    nodes = staged(signed.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.first("signature").alias("signature"), F.first("bands").alias("bands"),
        F.count(F.lit(1)).alias("n_rows"), F.min(place).alias("at")), "texts")

    keys = nodes.select("node", F.explode("bands").alias("key"))
    sizes = staged(keys.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1), "buckets")
    members = staged(keys.join(sizes, "key"), "members")
    reach = staged(members.groupBy("node").agg(F.sum("size").alias("reach")), "reach")
    texts = nodes.join(reach, "node").select("at.id", "at.version", "node").hint("shuffle_hash")
    sets = staged(docs.select(a_doc, "version", "text").join(texts, ["id", "version"]).select("node", "text")
                  .mapInArrow(_shingle_sets, "node binary, shingles array<bigint>"), "shingles")

    hub_links = staged(_links(_hub_pairs(members, reach), nodes, sets), "hub-links")
    apart = staged(sets.join(_open_texts(members, _around_hubs(hub_links)), "node"), "apart")
    others = _links(_remaining_pairs(apart), nodes, sets)
    groups = connected_components(hub_links.unionByName(others))
    named = nodes.select("node", "at", "n_rows").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    totals = named.groupBy("component").agg(F.min("at").alias("first"), F.sum("n_rows").alias("group_size"))
    verdicts = staged(attach(named.select("node", "component"), totals, "component", "node"), "groups")
    found = attach(rows, verdicts.drop("component"), "node", "doc_id")
    alone = signed.where(F.col("node").isNull()).select(
        "doc_id", "version", F.col("doc_id").alias("group_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"))
    return found.select(
        "doc_id", "version", F.when(~F.col("first.no_id"), F.col("first.id")).alias("group_id"), "group_size",
        (place == F.col("first")).alias("kept")).unionByName(alone)
