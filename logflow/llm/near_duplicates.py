"""Near-duplicate documents by an LSH forest over MinHash signatures.

A signature is read in several orders ("trees"). Sorting all documents by one order puts documents
with a long common prefix side by side, and a region is a run of neighbours that share a prefix. Its
depth adapts: sparse regions are taken at a shallow prefix, crowded ones are cut deeper until they
hold few enough documents to compare their signatures. A region hands on a spanning tree of its most
alike documents instead of all pairs, so groups of copies cost as many links as they have members.
Every link is then confirmed on the full shingle sets of both texts.

Estimates err, and a crowded region is not compared as a whole, so links may still be missing. What
is not connected by then is compared in full: documents of a region, whatever its size, that lie in
different groups and seem alike enough are compared by their shingle sets. Large regions are cut into
pieces of work, and a piece hands on only the true links that connect its groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.common import WordHashes, shingle_set, slices, stored, texts_of
from logflow.llm.components import connected_components


@dataclass(frozen=True)
class Forest:
    """Parameters of the search.

    shingle: words per shingle. threshold: least similarity of linked documents, in percent.
    trees, depth: number of signature orders and values in each. shallow: values that neighbours
    must share at least. region: documents whose signatures are compared with each other at most.
    slack: how far below the threshold, in percent, an estimate may lie for the link to be checked.
    """

    shingle: int = 5
    threshold: int = 80
    trees: int = 16
    depth: int = 8
    shallow: int = 2
    region: int = 256
    slack: int = 12

    @property
    def values(self) -> int:
        return 2 * self.trees * self.depth


def _factors(count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    return rng.integers(0, 2**63, count, np.uint64) * np.uint64(2) + np.uint64(1), rng.integers(0, 2**63, count, np.uint64)


def signature(shingles: np.ndarray, factors: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The smallest value of each hash function over a set, as 16 bits."""
    least = np.full(len(factors[0]), 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 2048):
        part = shingles[at : at + 2048]
        np.minimum(least, (part[None, :] * factors[0][:, None] + factors[1][:, None]).min(axis=1), out=least)
    return (least >> np.uint64(40)).astype(np.uint16)


def packed(values: np.ndarray) -> bytes:
    """The lowest four bits of each value, two values to a byte, as signatures are most of what is moved.

    Equal values stay equal, so no link is lost; one in 16 unlike values seems equal, which the shingles set right.
    """
    low = values.astype(np.uint8) & 15
    return (low[::2] << 4 | low[1::2]).tobytes()


def unpacked(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A row of values for each packed signature."""
    pairs = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
    return np.stack([pairs >> 4, pairs & 15], axis=2).reshape(len(column), -1)


def _sign(forest: Forest):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, factors = WordHashes(), _factors(forest.values)
        for batch in slices(batches, "text"):
            counts, digests, orders, sketches = [], [], [], []
            for text in texts_of(batch.column("text")):
                found = shingle_set(text, forest.shingle, hashes)
                counts.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                least = signature(found, factors)
                orders.append(least[: forest.trees * forest.depth].astype(">u2").tobytes() if len(found) else None)
                sketches.append(packed(least) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), *(pa.array(x, pa.binary()) for x in (digests, orders, sketches))],
                ["id", "n_shingles", "digest", "orders", "sketch"],
            )

    return run


def _alike(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    return np.count_nonzero(many == one, axis=1)


def spanning_links(sketches: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Links of a region: a spanning tree of the pairs that agree most, and each row's two best others.

    Only pairs that agree in at least ``least`` values are linked. If the values told similarities
    exactly, the tree would connect the same documents as all pairs above any threshold.
    """
    size, links = len(sketches), set()
    best, parent = np.full(size, -1), np.zeros(size, np.int64)
    outside, at = np.ones(size, bool), 0
    for _ in range(size):
        outside[at] = False
        agree = _alike(sketches[at], sketches)
        agree[at] = -1
        if size > 2:
            for other in np.argpartition(-agree, 1)[:2]:
                if agree[other] >= least:
                    links.add((min(at, int(other)), max(at, int(other))))
        better = outside & (agree > best)
        best[better], parent[better] = agree[better], at
        if not outside.any():
            break
        following = int(np.argmax(np.where(outside, best, -2)))
        if best[following] >= least:
            links.add((min(following, int(parent[following])), max(following, int(parent[following]))))
        at = following
    return list(links)


def region_links(keys: np.ndarray, sketches: np.ndarray, depth: int, forest: Forest, least: int) -> list[tuple[int, int]]:
    """Links among rows sorted by ``keys`` that share the first ``depth`` values.

    A region that is too large is cut where the next value changes; the first rows of its parts are
    linked as a region of their own. Where no value is left, or the parts are as many as the rows,
    it is cut into runs that overlap by one row.
    """
    size = len(keys)
    if size <= 1:
        return []
    if size <= forest.region:
        return spanning_links(sketches, least)
    starts = np.arange(0, size, forest.region - 1)
    if depth < forest.depth:
        parts = np.flatnonzero(np.r_[True, keys[1:, depth] != keys[:-1, depth]])
        if len(parts) <= size // 2:
            links = []
            for start, end in zip(parts, [*parts[1:], size], strict=True):
                inner = region_links(keys[start:end], sketches[start:end], depth + 1, forest, least)
                links += [(a + start, b + start) for a, b in inner]
            if len(parts) > 1:
                links += [(parts[a], parts[b]) for a, b in region_links(keys[parts], sketches[parts], forest.depth, forest, least)]
            return links
    links = []
    for start in starts:
        links += [(a + start, b + start) for a, b in spanning_links(sketches[start : start + forest.region], least)]
    return links


def _neighbours(forest: Forest):
    """Links of each region of a sorted partition; regions are held in memory up to 16 times their limit."""
    least = (forest.threshold - forest.slack) * forest.trees * forest.depth // 100

    def links(ids: np.ndarray, counts: np.ndarray, keys: np.ndarray, sketches: np.ndarray) -> pa.RecordBatch:
        found = region_links(keys, sketches, forest.shallow, forest, least)
        a, b = (np.array([link[k] for link in found], np.int64) for k in (0, 1))
        small, large = np.minimum(counts[a], counts[b]), np.maximum(counts[a], counts[b])
        a, b = a[100 * small >= forest.threshold * large], b[100 * small >= forest.threshold * large]
        return pa.RecordBatch.from_arrays([pa.array(np.maximum(ids[a], ids[b])), pa.array(np.minimum(ids[a], ids[b]))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            tree = np.asarray(batch.column("tree"))
            keys = np.frombuffer(b"".join(batch.column("key").to_pylist()), ">u2").reshape(batch.num_rows, -1)
            rows = [
                np.asarray(batch.column("id")),
                np.asarray(batch.column("n_shingles")),
                np.column_stack([tree, keys]),
                unpacked(batch.column("sketch")),
            ]
            rows = [np.concatenate(x) for x in zip(held, rows, strict=True)] if held else rows
            prefix = rows[2][:, : forest.shallow + 1]
            edges = np.flatnonzero(np.r_[True, (prefix[1:] != prefix[:-1]).any(axis=1)])
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                if end - start > 1:
                    yield links(*(x[start:end] for x in (rows[0], rows[1], rows[2][:, 1:], rows[3])))
            held = [x[edges[-1] :] for x in rows]
            if len(held[0]) > 16 * forest.region:
                yield links(held[0], held[1], held[2][:, 1:], held[3])
                held = [x[-1:] for x in held]
        if held and len(held[0]) > 1:
            yield links(held[0], held[1], held[2][:, 1:], held[3])

    return run


def alike_enough(own: np.ndarray, others: list[np.ndarray], threshold: int) -> np.ndarray:
    """Which of some sorted shingle sets, none of them empty, reach the threshold with ``own``."""
    sizes = np.array([len(other) for other in others])
    every = np.concatenate(others)
    shared = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
    both = np.add.reduceat(shared, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * both >= threshold * (len(own) + sizes - both)


def piece_links(
    parts: np.ndarray, groups: np.ndarray, counts: np.ndarray, sketches: np.ndarray, forest: Forest, sets: list[np.ndarray] | None = None
) -> list[tuple[int, int]]:
    """Links that connect the rows of a piece as all its links between different groups would.

    Rows of one part are compared with each other if there is no second one, and else with those of
    the other part only. Without ``sets`` a link joins rows that seem alike; with them, rows whose sets
    are, and the most promising pairs come first, as groups that are connected need no further check.
    One bit of each value rules out most pairs: bits of unlike values agree half the time, and the
    margin of six standard errors keeps what chance might hide.
    """
    values = sketches.shape[1]
    bits = np.packbits(sketches & 1, axis=1)
    bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.uint64)
    second = int(np.searchsorted(parts, parts[0], side="right"))
    split = second < len(parts)
    labels = np.arange(len(parts)) if sets is None else np.unique(groups, return_inverse=True)[1]
    margins = (-forest.slack,) if sets is None else (4, 0, -forest.slack)
    links, below = [], values + 1
    for margin in margins:
        least = min(100, forest.threshold + margin) * values // 100
        most = (values - least) / 2 + 3 * np.sqrt(values - least)
        for at in range(second if split else len(parts) - 1):
            start = second if split else at + 1
            found = start + np.flatnonzero((labels[start:] != labels[at]) & (groups[start:] != groups[at]))
            found = found[np.bitwise_count(bits[found] ^ bits[at]).sum(axis=1, dtype=np.int64) <= most]
            small, large = np.minimum(counts[found], counts[at]), np.maximum(counts[found], counts[at])
            found = found[100 * small >= forest.threshold * large]
            agree = _alike(sketches[at], sketches[found])
            found = found[(agree >= least) & (agree < below)]
            if sets is not None and len(found):
                found = found[alike_enough(sets[at], [sets[other] for other in found], forest.threshold)]
            if len(found):
                met, first = np.unique(labels[found], return_index=True)
                links += [(at, int(other)) for other in found[first]]
                labels[np.isin(labels, met)] = labels[at]
        below = least
    return links


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """All rows of one piece at a time, from a partition sorted by piece."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        pieces = np.asarray(batch.column("piece"))
        edges = np.flatnonzero(np.r_[not held or held[-1].column("piece")[0].as_py() != pieces[0], pieces[1:] != pieces[:-1]])
        for start, end in zip([0, *edges[edges > 0]], [*edges[edges > 0], len(pieces)], strict=True):
            if held and start in edges:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _compare(forest: Forest):
    """Links of each piece, confirmed where the rows bring their shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            parts, ids, groups, counts = (piece.column(name).to_numpy() for name in ("part", "id", "component", "n_shingles"))
            sketches = unpacked(piece.column("sketch"))
            sets = None
            if "shingles" in piece.column_names:
                sets = [np.frombuffer(own, np.uint64) for own in piece.column("shingles").to_pylist()]
            found = np.array(piece_links(parts, groups, counts, sketches, forest, sets), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], ["a", "b"])

    return run


def deal(rows: DataFrame, limit: int) -> DataFrame:
    """(id, component, part, piece): rows (id, component, crowd, weight) in pieces of work.

    Any two rows of a crowd that lie in different components meet in a piece. The largest component is
    compared with the others only, never with itself, so few outsiders among many copies cost few rows.
    A piece holds two parts of about ``limit`` weight each. Crowds of one component are left out.
    """
    groups = rows.groupBy("crowd", "component").agg(F.sum("weight").alias("weight"))
    heaviest = F.max(F.struct("weight", "component"))
    crowds = groups.groupBy("crowd").agg(heaviest.alias("main"), (F.sum("weight") - heaviest["weight"]).alias("rest")).filter("rest > 0")
    crowds = crowds.select(
        "crowd",
        F.col("main.component").alias("main"),
        F.ceil(F.col("rest") / limit).alias("rest_parts"),
        F.ceil(F.col("main.weight") / limit).alias("main_parts"),
    )
    inside, spread = F.col("component") == F.col("main"), F.xxhash64("id")
    part = F.when(inside, F.col("rest_parts") + F.pmod(spread, "main_parts")).otherwise(F.pmod(spread, "rest_parts"))
    meets = F.col("rest_parts") + F.when(inside, 0).otherwise(F.col("main_parts")) - 1
    placed = rows.join(crowds, "crowd").select("id", "component", "crowd", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), meets)).alias("other"))
    return placed.select("id", "component", "part", F.xxhash64("crowd", F.least("part", "other"), F.greatest("part", "other")).alias("piece"))


def _links_of(pieces: DataFrame, forest: Forest) -> DataFrame:
    return pieces.repartition("piece").sortWithinPartitions("piece", "part").mapInArrow(_compare(forest), "a long, b long")


def _shingled(forest: Forest):
    """Signature and full shingle set of each text that has one."""
    sign = _sign(forest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "text"):
            signed = next(sign(iter([batch])))
            sets = [shingle_set(text, forest.shingle, hashes).tobytes() for text in texts_of(batch.column("text"))]
            columns = [signed.column(name) for name in ("id", "n_shingles", "digest", "sketch")]
            made = pa.RecordBatch.from_arrays([*columns, pa.array(sets, pa.binary())], ["id", "n_shingles", "digest", "sketch", "shingles"])
            yield made.filter(made.column("digest").is_valid())

    return run


def _missed_links(texts: DataFrame, heads: DataFrame, components: DataFrame, forest: Forest) -> DataFrame:
    """(a, b): true links between documents that share a region but are not connected by ``components``.

    Documents that seem alike across components are found by their signatures first. What these links
    hold together is a crowd, and only for crowds are full shingle sets made and moved.
    """
    known = components.withColumnRenamed("node", "id")
    width = 2 * forest.depth
    regions = [F.xxhash64(F.lit(t), F.substring("orders", 1 + t * width, 2 * forest.shallow)) for t in range(forest.trees)]
    grouped = heads.select("id", "orders").join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    rows = grouped.select("id", "component", F.explode(F.array(*regions)).alias("crowd"))
    mixed = rows.groupBy("crowd").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    rows = stored(rows.join(mixed.select("crowd"), "crowd").withColumn("weight", F.lit(1)), "regions")
    seeming = _links_of(deal(rows, 4 * forest.region).join(heads.select("id", "n_shingles", "sketch"), "id"), forest)
    crowds = connected_components(seeming).select(F.col("node").alias("id"), F.col("component").alias("crowd"))

    sets = texts.join(crowds.select("id"), "id", "left_semi").mapInArrow(
        _shingled(forest), "id long, n_shingles long, digest binary, sketch binary, shingles binary"
    )
    sets = stored(sets.dropDuplicates(["id", "digest"]), "shingles")
    # A part holds about a thousand documents, or fewer long ones: their sets are in memory together.
    weighed = sets.groupBy("id").agg((2000 + F.sum("n_shingles")).alias("weight")).join(crowds, "id").join(known, "id", "left")
    members = weighed.select("id", F.coalesce("component", "id").alias("component"), "crowd", "weight")
    return _links_of(deal(members, 2_000_000).join(sets.drop("digest"), "id"), forest)


def _confirm(forest: Forest):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last, left = WordHashes(), None, None
        for batch in slices(batches, "text_b"):
            keep = []
            ids, others = batch.column("a").to_pylist(), texts_of(batch.column("text_b"))
            for row, (a, other) in enumerate(zip(ids, others, strict=True)):
                if a != last:
                    last, left = a, shingle_set(batch.column("text_a")[row].as_py() or "", forest.shingle, hashes)
                right = shingle_set(other, forest.shingle, hashes)
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= forest.threshold * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicates(docs: DataFrame, forest: Forest = Forest(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept): one row per row of ``docs``.

    Documents are linked when their shingle sets are alike enough; component_id is the smallest id
    that a document reaches over links, itself included, and kept marks that document. Words are
    separated by ASCII white space and compared with A-Z lower-cased. A text with fewer words than a
    shingle is one shingle. Null or empty texts, and texts without words, are linked with nothing.
    Repeated rows give repeated results. A row without an id is linked with nothing and kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = texts.mapInArrow(_sign(forest), "id long, n_shingles long, digest binary, orders binary, sketch binary")
    signed = stored(signed, "signatures")
    # Texts with equal sets are one class, represented by its smallest id.
    usable = signed.filter("id is not null and digest is not null")
    classes = usable.groupBy("digest").agg(F.min("id").alias("id"))
    heads = classes.join(usable.select("id", "digest", "n_shingles", "orders", "sketch"), ["digest", "id"]).dropDuplicates(["id", "digest"])

    heads = stored(heads, "heads")

    size = forest.trees * forest.depth
    width, half = 2 * forest.depth, -(-size // 2)
    trees = [
        F.struct(
            F.lit(t).alias("tree"),
            F.substring("orders", 1 + t * width, width).alias("key"),
            # The two halves take turns, so that an unlucky estimate in one tree differs in the next.
            F.substring("sketch", 1 + (t % 2) * (size - half), half).alias("sketch"),
        )
        for t in range(forest.trees)
    ]
    rows = heads.select("id", "n_shingles", F.explode(F.array(*trees)).alias("x")).select("id", "n_shingles", "x.*")
    ordered = rows.repartitionByRange("tree", "key", "id").sortWithinPartitions("tree", "key", "id")
    links = ordered.mapInArrow(_neighbours(forest), "a long, b long").filter("a <> b").distinct()

    links = stored(links, "candidates")
    # Few documents have a candidate, so only their texts are moved.
    linked = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    near = stored(texts.join(linked, "id", "left_semi"), "texts")
    pairs = (
        links.join(near.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(near.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
    )
    components = connected_components(pairs.mapInArrow(_confirm(forest), "a long, b long"))
    known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
    components = connected_components(known.union(_missed_links(texts, heads, components, forest)))

    named = classes.join(components, F.col("id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "id").alias("component")
    )
    out = signed.select("id", "n_shingles", "digest").join(named, "digest", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return out.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
