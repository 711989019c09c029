"""Groups of near copies: an exact join of documents on the Jaccard similarity of their word shingles.

A document is the set of its distinct runs of ``shingle`` words. Two documents
are linked when their sets share at least ``percent`` of 100 parts of their
union; groups are the connected components of the links. 1 - similarity is a
metric, so sets can be compared by way of pivots:

1. Equal sets are one class, and only one document of each class goes on.
2. Unrelated texts are all at distance 1 from each other, where pivots cannot
   tell them apart. So root regions come first. A set's hash range is cut into
   more parts than two linked sets can have differences; on at least one part
   they agree completely, and the next parts, however many are taken, hold less
   than one difference each on average. Classes that agree so meet in one region.
3. Inside a region, every set goes to its nearest pivot's cell, and also to
   each cell whose radius plus the linking distance reaches it (triangle
   inequality). Cells are joined in the same way, recursively. A region whose
   sets are already connected is finished, so a large group of near copies is
   never expanded into pairs.

No step drops, caps or samples candidates. A text with fewer words than that is
one shingle; a text without words, or null, has none and is linked to nothing.
Texts of any length are taken whole; other columns, whatever their names, play no
part; an empty table gives an empty result. Shingles are told apart by 52 bits and
classes by 64 bits of hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.llm.tables import add_columns, read, sized, slices, stored
from goldleaf.llm.words import mixed, sequences, words_of
from goldleaf.operators.graph import connected_components
from goldleaf.operators.joins import lookup

#: Each size class holds sets up to this many times its smallest size.
CLASS = 1.5
#: Parts of the hash range that each of a region's two sketches covers, one after the other.
RING = 8
#: Shingles of a region that one task joins; larger regions are split first.
REGION = 4_000_000
#: Pivots of a region, and rounds of splitting by pivots before what is left is joined block by block.
PIVOTS, ROUNDS = 8, 3
_HASH_BITS = 52


def shingle_sets(column: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of all texts, and the bounds of each text's."""
    found, bounds = [], [np.zeros(1, np.int64)]
    for at in range(0, len(column), 1 << 64 - _HASH_BITS):
        part = column.slice(at, 1 << 64 - _HASH_BITS)
        rows, hashes = sequences(words_of(part), shingle)
        keys = np.sort(rows.astype(np.uint64) << np.uint64(_HASH_BITS) | hashes >> np.uint64(64 - _HASH_BITS))
        if len(keys):
            keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
        counts = np.bincount((keys >> np.uint64(_HASH_BITS)).astype(np.int64), minlength=len(part))
        bounds.append(bounds[-1][-1] + np.cumsum(counts))
        found.append(keys & np.uint64((1 << _HASH_BITS) - 1))
    return np.concatenate(found or [np.empty(0, np.uint64)]), np.concatenate(bounds)


def set_hashes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values), dtype=np.uint64)])
    return mixed(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def least_union(differences: int, percent: int) -> int:
    """Size of the smallest union of two linked sets with so many shingles in one of them only."""
    return -(-100 * differences // (100 - percent))


def region_keys(values: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set number, region key and pair of sketches for every region that a set belongs to.

    In at least one region that two linked sets share, their sketches are ``close``.
    """
    sizes = np.diff(bounds)
    # Below this size, linked sets differ in one shingle at most, and are matched by leaving one out.
    low = least_union(2, percent) - 1
    out = [_small_keys(values, bounds, sizes, least_union(1, percent) - 1, low)]
    while len(sizes) and percent * low <= 100 * sizes.max():
        high = int(low * CLASS)
        members = np.flatnonzero((100 * sizes >= percent * low) & (sizes < high))
        if len(members):
            out.append(_ring_keys(values, bounds, sizes, members, 2 * (high - 1) * (100 - percent) // (100 + percent)))
        low = high
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _small_keys(values: np.ndarray, bounds: np.ndarray, sizes: np.ndarray, least: int, below: int) -> tuple[np.ndarray, ...]:
    """The set itself, and the set without each one of its shingles."""
    members = np.flatnonzero((sizes >= least) & (sizes < below))
    rows = np.repeat(members, sizes[members])
    at = np.repeat(bounds[members], sizes[members]) + np.arange(len(rows)) - np.repeat(np.cumsum(sizes[members]) - sizes[members], sizes[members])
    codes = mixed(values[at])
    total = np.zeros(len(sizes), np.uint64)
    np.add.at(total, rows, codes)
    keys = mixed(np.concatenate([total[members], total[rows] - codes]))
    return np.concatenate([members, rows]), keys, np.zeros((len(keys), 2), np.uint64)


def _ring_keys(values: np.ndarray, bounds: np.ndarray, sizes: np.ndarray, members: np.ndarray, differences: int) -> tuple[np.ndarray, ...]:
    """Keys of sets that differ in at most ``differences`` shingles where they are linked."""
    spare = 3 + differences // 16
    parts = differences + 1 + spare
    sizes = sizes[members]
    at = np.repeat(bounds[members] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    shingles = values[at]
    part = (shingles >> np.uint64(_HASH_BITS - 32)) * np.uint64(parts) >> np.uint64(32)
    cells = np.repeat(np.arange(len(members)) * parts, sizes) + part.astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
    codes = mixed(shingles)
    content = np.zeros(len(members) * parts, np.uint64)
    sketch, filled = content.copy(), np.zeros(len(content), bool)
    content[cells[first]] = np.add.reduceat(codes, first)
    sketch[cells[first]] = np.bitwise_xor.reduceat(np.uint64(1) << (codes >> np.uint64(58)), first)
    filled[cells[first]] = True
    ring = sketch.reshape(len(members), parts)
    for step in (1, 2, 4):
        ring = ring ^ np.roll(ring, -step, axis=1)
    # Two sets can agree on more empty parts than there are to spare only if both have that many.
    filled = filled.reshape(ring.shape)
    wanted = filled | ((~filled).sum(1) > spare)[:, None]
    number = np.arange(parts, dtype=np.uint64) * np.uint64(2) + np.uint64(parts << 32)
    keys = mixed(content.reshape(ring.shape) + mixed(number)[None, :])[wanted]
    sketches = np.zeros((len(keys), 2), np.uint64)
    if parts >= RING:
        sketches[:, 0] = ring[wanted]
    if parts >= 2 * RING:
        sketches[:, 1] = np.roll(ring, -RING, axis=1)[wanted]
    return np.repeat(members, wanted.sum(1)), keys, sketches


def close(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether sketches leave room for a link: less than one difference for each part that they cover, from the first on."""
    apart = np.bitwise_count(one ^ other)
    return (apart[..., 0] < RING) & (apart[..., 0] + apart[..., 1] < 2 * RING)


def gathered(keys: np.ndarray, sketches: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same regions with one class for each key and sketch.

    The others are linked to it in regions of their own, one for each group of such classes. So many near
    copies leave a task as few rows for each key that they share.
    """
    places = mixed(keys) + mixed(sketches[:, 0] + mixed(sketches[:, 1]))
    _, first, place = np.unique(places, return_index=True, return_inverse=True)
    pairs = stars(np.column_stack([classes[first][place], classes]))
    heads, group = np.unique(pairs[:, 0], return_inverse=True)
    total = np.zeros(len(heads), np.uint64)
    np.add.at(total, group, mixed(pairs[:, 1].view(np.uint64)))
    own = mixed(total + heads.view(np.uint64))
    keys = np.concatenate([keys[first], own, own[group]])
    none = np.zeros((len(own) + len(group), 2), np.uint64)
    return keys, np.concatenate([sketches[first], none]), np.concatenate([classes[first], heads, pairs[:, 1]])


def stars(pairs: np.ndarray) -> np.ndarray:
    """Pairs that connect the same numbers, each directly to the smallest one; chains would take many rounds to follow."""
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    names, ends = np.unique(pairs, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    label = np.arange(len(names))
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        for end in (label[a], label[b]):
            np.minimum.at(label, end, low)
        while (label[label] != label).any():
            label = label[label]
    outer = label != np.arange(len(names))
    return np.column_stack([names[label[outer]], names[outer]])


def region_links(keys: np.ndarray, sketches: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Pairs of classes that connect all classes of each region whose sketches are close enough to be linked."""
    order = np.lexsort((classes, keys))
    keys, sketches, classes = keys[order], sketches[order], classes[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (classes[1:] != classes[:-1])
    keys, sketches, classes = keys[fresh], sketches[fresh], classes[fresh]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    pairs = [np.empty((0, 2), np.int64)]
    small = first[counts == 2]
    pairs.append(np.column_stack([classes[small], classes[small + 1]])[close(sketches[small], sketches[small + 1])])
    for at, n in zip(first[counts > 2].tolist(), counts[counts > 2].tolist(), strict=True):
        left = np.arange(at, at + n)
        while len(left):
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                node = queue.pop()
                linked = close(sketches[left], sketches[node])
                near, left = left[linked], left[~linked]
                pairs.append(np.column_stack([np.full(len(near), classes[node]), classes[near]]))
                queue.extend(near.tolist())
    return stars(np.concatenate(pairs))


def distances(values: np.ndarray, bounds: np.ndarray, pivot: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard distance of every set to ``pivot``, and whether they are linked."""
    at = np.minimum(np.searchsorted(pivot, values), len(pivot) - 1)
    shared = np.concatenate([[0], np.cumsum(pivot[at] == values)])
    shared = shared[bounds[1:]] - shared[bounds[:-1]]
    union = np.diff(bounds) + len(pivot) - shared
    return 1 - shared / union, 100 * shared >= percent * union


def join_region(values: np.ndarray, bounds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which are connected by links, by their number in the region."""
    groups, links, reach = np.arange(len(bounds) - 1), [], 1 - percent / 100
    regions = [groups.copy()]
    while regions:
        region = regions.pop()
        labels, counts = np.unique(groups[region], return_counts=True)
        if len(labels) < 2:
            continue
        # Every pair of different groups has a set outside the largest group, so those serve as pivots.
        outside = region[groups[region] != labels[counts.argmax()]]
        pivots = outside[np.linspace(0, len(outside) - 1, min(PIVOTS, len(outside))).astype(int)]
        pivots = np.unique(pivots)
        sizes = bounds[region + 1] - bounds[region]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        part = values[np.repeat(bounds[region] - starts[:-1], sizes) + np.arange(starts[-1])]
        far = np.empty((len(pivots), len(region)))
        for k, pivot in enumerate(pivots.tolist()):
            far[k], linked = distances(part, starts, values[bounds[pivot] : bounds[pivot + 1]], percent)
            for other in region[linked & (groups[region] != groups[pivot])].tolist():
                if groups[other] != groups[pivot]:
                    links.append((pivot, other))
                    groups[groups == groups[other]] = groups[pivot]
        rest = ~np.isin(region, pivots)
        region, far = region[rest], far[:, rest]
        if len(region) < 2:
            continue
        home = far.argmin(0)
        cells = [region[far[k] <= far[k][home == k].max() + reach + 1e-9] for k in range(len(pivots)) if (home == k).any()]
        regions.extend(cells if sum(map(len, cells)) <= CLASS * len(region) else [region])
    return links


def _sets(frame: DataFrame, shingle: int) -> DataFrame:
    """(region, class, n, shingles) for rows of (region, class, text)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, bounds = shingle_sets(part.column("text"), shingle)
                packed = pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
                columns = [part.column("region"), part.column("class"), pa.array(np.diff(bounds)), packed]
                # Another text may have the same doc_id as the one that stands for the class.
                own = set_hashes(values, bounds) == part.column("class").to_numpy()
                yield pa.RecordBatch.from_arrays(columns, ["region", "class", "n", "shingles"]).filter(pa.array(own))

    return frame.select("region", "class", "text").mapInArrow(run, "region bigint, class bigint, n bigint, shingles binary")


def contracted(links: DataFrame) -> DataFrame:
    """(src, dst) links that connect the same classes, about one for each class however many tasks linked it.

    Every class names the smallest classes that it was linked to (``src``), one for each task or pivot at most.
    It keeps the smallest of them, and the others are linked to that one.
    """
    named = links.groupBy("dst").agg(F.collect_set("src").alias("found"))
    pairs = named.select(F.array_min("found").alias("src"), F.explode(F.array_union(F.array("dst"), "found")).alias("dst"))
    return pairs.filter("src != dst").distinct()


def _measured(sets: DataFrame, percent: int) -> DataFrame:
    """(region, class, n, pivot, far, linked): the distance of every set to each pivot of its region.

    A region is dealt to tasks in pieces; the region's pivots come first in each piece, and sets pass by one batch at a time.
    """
    rank = F.row_number().over(Window.partitionBy("region").orderBy("class"))
    pieces = F.ceil(F.col("total") / REGION).cast("int")
    pivots = sets.withColumn("rank", rank).filter(F.col("rank") <= PIVOTS).drop("rank")
    pivots = pivots.withColumn("piece", F.explode(F.sequence(F.lit(0), pieces - 1))).withColumn("pivot", F.lit(True))
    dealt = sets.withColumn("piece", F.pmod(F.xxhash64("class"), pieces).cast("int")).withColumn("pivot", F.lit(False)).unionByName(pivots)
    columns = ["region", "piece", "pivot", "class", "n", "shingles"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, pivots = None, []
        for batch in batches:
            out = []
            for region, piece, pivot, own, n, shingles in zip(*(batch.column(i) for i in range(6)), strict=True):
                if place != (region.as_py(), piece.as_py()):
                    place, pivots = (region.as_py(), piece.as_py()), []
                values = np.frombuffer(shingles.as_buffer(), np.uint64)
                if pivot.as_py():
                    pivots.append((own.as_py(), values.copy()))
                    continue
                for name, other in pivots:
                    far, linked = distances(values, np.array([0, len(values)]), other, percent)
                    out.append((place[0], own.as_py(), n.as_py(), name, far[0], linked[0]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], ["region", "class", "n", "pivot", "far", "linked"])

    placed = dealt.select(columns).repartition("region", "piece").sortWithinPartitions("region", "piece", F.desc("pivot"))
    return stored(placed.mapInArrow(run, "region bigint, class bigint, n bigint, pivot bigint, far double, linked boolean"), "pivots")


def _split(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One round of pivots on regions too large for a task.

    Returns the cells that still need joining, the regions whose sets are too far from each other for cells
    to separate them, and the links to pivots.
    """
    reach = 1 - percent / 100 + 1e-9
    measured = _measured(sets, percent)
    links = measured.filter("linked AND class != pivot").select(F.least("class", "pivot").alias("src"), F.greatest("class", "pivot").alias("dst"))
    nearest = measured.groupBy("region", "class").agg(F.min_by("pivot", F.struct("far", "pivot")).alias("pivot"), F.min("far").alias("radius"))
    cells = measured.groupBy("region", "pivot").agg(F.min(F.when(~F.col("linked"), F.col("far"))).alias("outside"))
    cells = cells.join(nearest.groupBy("region", "pivot").agg(F.max("radius").alias("radius")), ["region", "pivot"])
    # Sets linked to the pivot are connected already; they stay only where a set that is not may be linked to them.
    placed = measured.join(F.broadcast(cells), ["region", "pivot"]).filter(
        (F.col("far") <= F.col("radius") + reach) & F.col("outside").isNotNull() & (~F.col("linked") | (F.col("far") + reach >= F.col("outside")))
    )
    sizes = placed.groupBy("region").agg(F.sum("n").alias("copied"))
    apart = sets.select("region", "total").distinct().join(sizes, "region").filter(F.col("copied") > CLASS * F.col("total")).select("region")
    placed = stored(placed.join(F.broadcast(apart.withColumn("whole", F.lit(True))), "region", "left").select("region", "class", "pivot", "whole"), "placed")
    whole = sets.join(placed.filter("whole").select("region", "class").distinct(), ["region", "class"])
    cells = sets.join(placed.filter("whole IS NULL"), ["region", "class"])
    return cells.select(F.xxhash64("region", "pivot").alias("region"), "class", "n", "shingles"), whole, links


def _blocks(sets: DataFrame) -> DataFrame:
    """Regions with a ``total`` as regions of two blocks each, so that every two sets meet in one of them."""
    blocks = F.ceil(2 * F.col("total") / REGION).cast("int")
    dealt = sets.withColumn("own", F.pmod(F.xxhash64("class"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    region = F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other"))
    return dealt.select(region.alias("region"), "class", "n", "shingles")


def join_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(src, dst) links that connect all linked classes of each region of (region, class, n, shingles)."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("class")
        classes = table.column("class").to_numpy()
        values = np.frombuffer(b"".join(table.column("shingles").to_pylist()), np.uint64)
        links = join_region(values, np.concatenate([[0], np.cumsum(table.column("n").to_numpy())]), percent)
        pairs = stars(classes[np.array(links, np.int64).reshape(-1, 2)])
        return pa.table({"src": pairs[:, 0], "dst": pairs[:, 1]})

    ready, links = [], []
    for attempt in range(ROUNDS + 1):
        large = sets.groupBy("region").agg(F.sum("n").alias("total")).filter(F.col("total") > REGION)
        if large.isEmpty():
            break
        # One row for at least REGION shingles.
        sets = sets.join(F.broadcast(large), "region", "left")
        ready.append(sets.filter(F.col("total").isNull()).drop("total"))
        sets = sets.filter(F.col("total").isNotNull())
        if attempt == ROUNDS:
            sets = _blocks(sets)
            break
        cells, whole, found = _split(sets, percent)
        ready.append(_blocks(whole))
        links.append(found)
        sets = stored(cells, "cells")
    for part in ready:
        sets = sets.unionByName(part)
    out = sets.groupBy("region").applyInArrow(run, "src bigint, dst bigint")
    for found in links:
        out = out.unionByName(found)
    return contracted(out)


def _meetings(texts: DataFrame, shingle: int, percent: int, tasks: int | None = None) -> DataFrame:
    """(src, dst) links that connect the classes of each region, which ``tasks`` tasks find (by default as many as a shuffle has)."""
    names = ["key", "sketch", "beyond", "class"]

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text"):
                values, bounds = shingle_sets(part.column("text"), shingle)
                classes = set_hashes(values, bounds)
                rows, keys, sketches = region_keys(values, bounds, percent)
                new = np.zeros(len(classes), bool)
                for row, own in enumerate(classes.tolist()):
                    new[row] = own not in seen
                    seen.add(own)
                kept = new[rows]
                keys, sketches, classes = gathered(keys[kept], sketches[kept], classes[rows[kept]])
                columns = [keys.view(np.int64), *sketches.view(np.int64).T, classes]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([(x, pa.int64()) for x in names]))
        keys, first, second, classes = (table.column(x).to_numpy() for x in names)
        pairs = region_links(keys.view(np.uint64), np.column_stack([first, second]).view(np.uint64), classes)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

    rows = texts.select("text").mapInArrow(keyed, ", ".join(f"{x} bigint" for x in names))
    dealt = rows.repartition(tasks, "key") if tasks else rows.repartition("key")
    return contracted(dealt.mapInArrow(meet, "src bigint, dst bigint"))


def _regions(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(class, region) of every class that shares a region with another one."""
    near = stored(_meetings(texts, shingle, percent), "regions")
    nodes = near.select(F.col("src").alias("node")).union(near.select("dst")).distinct()
    return connected_components(nodes, near).select(F.col("node").alias("class"), F.col("component").alias("region"))


def _row() -> Column:
    """Tells rows apart by their id and text."""
    return F.xxhash64("doc_id", "text")


def _grouped(texts: DataFrame, shingle: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Every row of (doc_id, text) as (doc_id, row, n_shingles, class), and (class, component) of all linked classes."""
    if shingle < 1 or not 1 <= percent <= 99:
        raise ValueError(f"no near copies by {percent}% of runs of {shingle} words")

    def describe(column: pa.Array) -> list:
        values, bounds = shingle_sets(column, shingle)
        return [np.diff(bounds), set_hashes(values, bounds)]

    described = add_columns(texts.withColumn("row", _row()), "text", "n_shingles bigint, class bigint", describe).drop("text")
    described = stored(described, "classes")
    roots = _regions(texts, shingle, percent)
    # One row stands for all with the same shingles.
    chosen = described.filter("n_shingles > 0").groupBy("class").agg(F.min("row").alias("row")).join(roots, "class")
    chosen = stored(chosen, "candidates")
    sets = stored(_sets(texts.withColumn("row", _row()).join(sized(chosen, 48), "row"), shingle), "sets")
    links = stored(join_sets(sets, percent), "links")
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst"))
    return described, connected_components(nodes, links).withColumnRenamed("node", "class")


def group_near_copies(documents: DataFrame, shingle: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id): ``component_id`` is the smallest ``doc_id`` of the document's group.

    Documents are linked when at least ``percent`` (1 to 99) of 100 parts of their runs of ``shingle`` words are shared.
    Every row is grouped by its own text, also where rows share a ``doc_id``; rows without one are left out.
    """
    described, linked = _grouped(documents.select("doc_id", "text").filter(F.col("doc_id").isNotNull()), shingle, percent)
    first = described.filter("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    named = first.join(linked, "class", "left").filter("copies > 1 OR component IS NOT NULL")
    named = stored(named.withColumn("component", F.coalesce("component", "class")).drop("copies"), "named")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "component").select(F.col("class").alias("named"), "component_id")
    found = lookup(described, named, F.col("class"), F.col("named"))
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_copy(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near copies, linked as in ``group_near_copies``.

    The row with the smallest ``doc_id`` stays; a row without one only where none of its group has one. Rows that
    share a ``doc_id`` are judged by their own texts, and of equal rows one stays. Rows without words all stay.
    """
    described, linked = _grouped(documents.select("doc_id", "text"), shingle, percent)
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    rows = described.filter("n_shingles > 0").groupBy("class", "row").agg(F.min(order).alias("place"), F.count("*").alias("copies"))
    first = rows.groupBy("class").agg(F.min("place").alias("first"), F.sum("copies").alias("copies")).join(linked, "class", "left")
    first = stored(first.filter("copies > 1 OR component IS NOT NULL").withColumn("component", F.coalesce("component", "class")), "named")
    best = first.groupBy("component").agg(F.min("first").alias("best"))
    named = first.join(best, "component").select(F.col("class").alias("named"), F.col("best.row").alias("best"))
    # Rows that go, and those that stay once of several.
    judged = lookup(rows, named, F.col("class"), F.col("named"), how="inner").filter("row != best OR copies > 1")
    judged = stored(judged.select("row", (F.col("row") == F.col("best")).alias("stays")), "copies")
    kept = documents.join(sized(judged.select(F.col("row").alias("__row")), 16), _row() == F.col("__row"), "left_anti")
    repeated = judged.filter("stays").select(F.col("row").alias("__row"))
    if repeated.isEmpty():
        return kept
    once = documents.withColumn("__row", _row()).join(sized(repeated, 16), "__row", "left_semi").dropDuplicates(["__row"])
    return kept.unionByName(once.drop("__row"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document of ``folder``."""
    return group_near_copies(read(spark, folder, "documents"))
