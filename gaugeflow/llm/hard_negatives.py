"""Mine hard negatives: for an anchor and a vector of its label, the nearest vectors of other labels.

Vectors are scaled to whole numbers, so inner products are exact. They are dealt to shards, and the task
that owns a shard packs it into an R-tree by sort-tile-recursive: rows are sorted along one coordinate after
another and cut into tiles, and each tile has its bounding box. Together with an anchor, the least
and greatest value of each coordinate in a box give an interval for the inner products of all vectors in it.

A search takes boxes from a queue, the highest possible product first. It drops boxes whose interval lies
outside the wanted scores, and stops when the next box is strictly below the k-th best found. Anchors pass
through every shard, so their number times that of shards is shuffled; no task holds more than one tree.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Vectors of a shard, about; vectors of a leaf; boxes in a box of the next level.
SHARD, LEAF, FAN = 8192, 64, 8
FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])
FOUND_SCHEMA = "anchor_id long, positive_id long, positive_score long, id long, score long"


def tiles(rows: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """The rows' numbers in tiles of at most ``leaf``, by sort-tile-recursive, the widest coordinates first."""
    axes = np.argsort(-rows.std(axis=0), kind="stable") if len(rows) else []

    def cut(order: np.ndarray, depth: int) -> list[np.ndarray]:
        leaves = math.ceil(len(order) / leaf)
        if leaves <= 1 or depth == len(axes):
            return [order[k : k + leaf] for k in range(0, len(order), leaf)]
        slabs = math.ceil(leaves ** (1 / (len(axes) - depth)) - 1e-9)
        order = order[np.argsort(rows[order, axes[depth]], kind="stable")]
        step = math.ceil(leaves / slabs) * leaf
        return [tile for k in range(0, len(order), step) for tile in cut(order[k : k + step], depth + 1)]

    return cut(np.arange(len(rows)), 0)


class Tree:
    """An R-tree; level 0 has the boxes of the leaves, the last level at most FAN boxes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        self.leaves = tiles(rows)
        self.ids, self.labels, self.rows = ([column[leaf] for leaf in self.leaves] for column in (ids, labels, rows))
        self.levels = [(np.array([r.min(0) for r in self.rows]), np.array([r.max(0) for r in self.rows]))]
        while len(self.levels[-1][0]) > FAN:
            starts = np.arange(0, len(self.levels[-1][0]), FAN)
            low, high = self.levels[-1]
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def intervals(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each level, the least and greatest inner product of each anchor with each box."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, high in self.levels]

    def search(self, intervals: list[tuple[np.ndarray, np.ndarray]], score: Callable[[int], tuple[np.ndarray, np.ndarray]], k: int,
               low: float = -math.inf, high: float = math.inf) -> list[tuple[int, int]]:
        """(score, id) of the k highest scores from low to high; ties by the smaller id.

        ``intervals`` are one anchor's, ``score`` gives the ids and scores of a leaf's vectors that count.
        """
        best: list[tuple[int, int]] = []  # the worst first

        def add(level: int, boxes: range) -> None:
            least, most = intervals[level]
            for box in boxes:
                if most[box] >= low and least[box] <= high:
                    heapq.heappush(queue, (-most[box], level, box))

        queue: list[tuple[float, int, int]] = []
        add(len(self.levels) - 1, range(len(self.levels[-1][0])))
        while queue:
            most, level, box = heapq.heappop(queue)
            if len(best) == k and -most < best[0][0]:
                break
            if level:
                add(level - 1, range(box * FAN, min((box + 1) * FAN, len(self.levels[level - 1][0]))))
                continue
            ids, scores = score(box)
            inside = (scores >= max(low, best[0][0] if len(best) == k else low)) & (scores <= high)
            for entry in zip(scores[inside].tolist(), (-ids[inside]).tolist()):
                if len(best) < k:
                    heapq.heappush(best, entry)
                else:
                    heapq.heappushpop(best, entry)
        return [(int(s), -i) for s, i in sorted(best, reverse=True)]


def _whole(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows; doubles when inner products are exact in them."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size) if size else np.zeros((len(vectors), 0), np.int64)
    return rows.astype(float) if size * float(np.abs(rows).max(initial=0)) ** 2 < 2**52 else rows


def _searched(vectors: DataFrame, anchors: DataFrame, shards: int, k: int, window: tuple[int, int] | None) -> DataFrame:
    """What each shard finds for each anchor: vectors of its label, or with a window those of other labels."""

    def answer(tree: Tree, asked: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
        rows, wanted = _whole(asked.column("vector"), size), asked.column("positives").to_pylist()
        ids, labels = asked.column("id").to_pylist(), asked.column("label").to_pylist()
        found, levels = [], tree.intervals(rows)
        for a, anchor in enumerate(rows):
            seen: dict[int, tuple[np.ndarray, np.ndarray]] = {}

            def score(box: int) -> tuple[np.ndarray, np.ndarray]:
                if box not in seen:
                    same = tree.labels[box] == labels[a]
                    counts = ~same if window else same & (tree.ids[box] != ids[a])
                    seen[box] = tree.ids[box][counts], tree.rows[box][counts] @ anchor
                return seen[box]

            own = [(least[a], most[a]) for least, most in levels]
            if window is None:
                found += [(ids[a], None, None, i, s) for s, i in tree.search(own, score, k)]
                continue
            for p in wanted[a]:
                low, high = -(-window[0] * p["score"] // 100), window[1] * p["score"] // 100
                found += [(ids[a], p["id"], p["score"], i, s) for s, i in tree.search(own, score, k, low, high)] if low <= high else []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], schema=FOUND)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come by length and shard, first the vectors of a shard and then the anchors.
        held, of, tree = [], None, None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("size", "shard", "asks")], axis=1) if batch.num_rows else np.zeros((0, 3), np.int64)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)] if len(keys) else [0]
            for start, end in zip(cuts, cuts[1:]):
                part, (size, shard, asks) = batch.slice(start, end - start), keys[start].tolist()
                if of != (size, shard):
                    held, of, tree = [], (size, shard), None
                if not asks:
                    held.append(part)
                elif held or tree:
                    if held:
                        whole = pa.Table.from_batches(held).combine_chunks()
                        tree = Tree(whole["id"].to_numpy(), whole["label"].to_numpy(), _whole(whole["vector"].combine_chunks(), size))
                        held = []
                    for k_row in range(0, part.num_rows, 256):
                        yield from answer(tree, part.slice(k_row, 256), size)

    everywhere = anchors.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("asks", F.lit(1))
    owned = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn("asks", F.lit(0))
    if "positives" not in anchors.columns:
        everywhere = everywhere.withColumn("positives", F.lit(None).cast("array<struct<id:long,score:long>>"))
    both = owned.withColumn("positives", F.lit(None).cast("array<struct<id:long,score:long>>")).unionByName(everywhere)
    order = ["size", "shard", "asks", "id"]
    return both.repartition(shards, "size", "shard").sortWithinPartitions(*order).mapInArrow(search, FOUND_SCHEMA)


def _first(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The first k rows of each key, with their rank. Spark cuts them to k before the shuffle too."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256,
         id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors.

    Scores are inner products of the vectors times ``scale``, rounded down, and must fit in 64 bits. An
    anchor's positives are the nearest others of its label. The negatives of a pair are the nearest vectors
    of other labels that score from window[0] to window[1] percent of the positive. Ties go to the smaller
    id. Vectors of different lengths are not compared. Rows with a null id, label or vector, or a null or
    non-finite component, take no part. Rows that share an id are candidates of their own; the least of
    them is the anchor. An empty table gives an empty result, and other columns are not read.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    taking_part = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    vectors = table.where(taking_part).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"),
        F.size(vector_col).alias("size"), is_anchor.alias("anchor")).checkpoint()
    shards = max(1, math.ceil(vectors.count() / SHARD))
    anchors = vectors.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector", "size")).alias("a")).select("id", "a.*")
    vectors = vectors.drop("anchor")
    near = _first(_searched(vectors, anchors, shards, positives, None), ["anchor_id"], positives)
    # At most ``positives`` entries in a list.
    pairs = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = _searched(vectors, anchors.join(pairs, "id"), shards, negatives, window)
    return _first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
