"""Near-duplicate vectors by NN-descent on cosine similarity.

Every vector has a short list of near neighbours. The first lists come from sorting all vectors along
random hyperplanes and comparing those that end up side by side. Then lists improve in rounds:
neighbours of the same vector are compared, since they are likely neighbours too. Each round adds new
sorts. Links may be rare, so recall is measured on probes: vectors added for the search that are just
near enough to one of the table's. Rounds end once enough probes have found a link.

Equal vectors are merged before the search and count as often as they occur.

Links are the list entries above the threshold. A list can be saturated: all its entries are links and
there may be more, also with other groups. So representatives of the groups that can fill a list search
again, for groups other than their own, until no two groups are left that lie near each other. Groups
near each other are compared whole, in blocks, and only counts and one link for each vector and group
leave a task. Should the search find too few of the probes or of the links of some audited vectors, all
vectors are compared in that way. Similarities are computed in double precision from the stored vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window, functions as F

from gaugeflow.llm.components import components

#: Entries of a list, vectors compared side by side, sorts at the start, most rounds.
LIST, BESIDE, SORTS, MOST_ROUNDS = 10, 256, 6, 8
#: Hyperplanes of a sort: more than any table needs to tell its vectors apart.
PLANES = 40
#: Probes of a search, and vectors whose links are counted among all others; the share to be found of both.
AUDITED, ENOUGH = 1000, 0.99
#: Vectors in a block of a group.
BLOCK = 2048
#: Representatives of a group: so many from each side of a few hyperplanes, so that wide groups have more.
SIDES, EACH = 6, 4


def units(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of length 1, with zeros after the shorter ones; only vectors of one length are compared."""
    sizes = np.diff(vectors.offsets.to_numpy())
    inside = np.arange(sizes.max(initial=1)) < sizes[:, None]
    rows = np.zeros(inside.shape)
    rows[inside] = vectors.flatten().to_numpy()
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Tables of whole runs of rows whose first ``keys`` columns are equal."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table, last: bool) -> tuple[pa.Table, pa.Table]:
        if last or not table.num_rows:
            return table, table.slice(table.num_rows)
        same = np.ones(table.num_rows, bool)
        for k in range(keys):
            column = table.column(k).to_numpy()
            same &= column == column[-1]
        start = table.num_rows - int(same[::-1].argmin() if not same.all() else len(same))
        return table.slice(0, start), table.slice(start)

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        whole, rest = cut(pa.Table.from_batches(held), False)
        if whole.num_rows:
            yield whole.combine_chunks()
        held = rest.to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _first_lists(vectors: DataFrame, turn: int) -> DataFrame:
    """(src, dst, cosine): the nearest of other groups' vectors beside each one in each sort of this turn."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in np.unique(lengths := batch.column(2).to_numpy()) if batch.num_rows else ():
                part = batch.filter(pa.array(lengths == size))
                # The same hyperplanes in every task.
                planes = np.random.default_rng([int(size), turn]).normal(size=(int(size), SORTS * PLANES))
                above = (units(part.column(1)) @ planes > 0).reshape(-1, SORTS, PLANES)
                codes = above @ (1 << np.arange(PLANES, dtype=np.int64))
                for k in range(SORTS):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), k, np.int32)), part.column(2), pa.array(codes[:, k]), part.column(0), part.column(1), part.column(3)], ["sort", "size", "code", "id", "vector", "root"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column(0).to_numpy().astype(np.int64) << 32 | batch.column(1).to_numpy()
            for key in np.unique(group):
                run = batch.filter(pa.array(group == key))
                ids, rows, roots = run.column(2).to_numpy(), units(run.column(3)), run.column(4).to_numpy()
                for start in range(0, len(ids), BESIDE):
                    here, near = ids[start : start + BESIDE], rows[start : start + BESIDE]
                    cosines = near @ near.T
                    group_of = roots[start : start + BESIDE]
                    cosines[group_of[:, None] == group_of] = -2
                    most = min(LIST, len(here) - 1)
                    if most > 0:
                        best = np.argpartition(-cosines, most - 1, axis=1)[:, :most]
                        found = np.take_along_axis(cosines, best, 1).ravel()
                        other = found > -2
                        yield _edges(np.repeat(here, most)[other], here[best.ravel()][other], found[other])

    kind = vectors.schema["vector"].dataType.simpleString()
    placed = vectors.select("id", "vector", F.size("vector").alias("size"), "root").mapInArrow(places, f"sort int, size int, code long, id long, vector {kind}, root long")
    # Ranges of codes, so that a large group of like vectors is spread over tasks.
    ordered = placed.repartitionByRange("sort", "size", "code", "id").sortWithinPartitions("sort", "size", "code", "id").drop("code")
    return ordered.mapInArrow(compare, "src long, dst long, cosine double")


def _edges(src: np.ndarray, dst: np.ndarray, cosine: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst), pa.array(cosine)], ["src", "dst", "cosine"])


def _best(edges: DataFrame) -> DataFrame:
    """The LIST nearest entries for each src. Spark cuts lists to that length before it shuffles them too."""
    nearest = Window.partitionBy("src").orderBy(F.desc("cosine"), "dst")
    return edges.groupBy("src", "dst").agg(F.max("cosine").alias("cosine")).withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= LIST).drop("place")


def _improved(lists: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compare the vectors on each list, and its owner, with those of other groups; keep what is nearer than before."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, 1):
            owner, ids, worst = (table.column(k).to_numpy() for k in range(3))
            starts = np.flatnonzero(np.diff(owner, prepend=owner[0] - 1))
            place = np.arange(len(owner)) - np.repeat(starts, np.diff(np.append(starts, len(owner))))
            group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(owner))))
            rows, roots = units(table.column(3).combine_chunks()), table.column(4).to_numpy()
            for low in range(0, len(starts), 1024):
                here = (group >= low) & (group < low + 1024)
                count = int(group[here].max()) - low + 1
                spots = (group[here] - low, place[here])
                box = np.zeros((count, int(place[here].max()) + 1, rows.shape[1]))
                names, limits = np.full(box.shape[:2], -1, np.int64), np.full(box.shape[:2], 9.0)
                groups = np.zeros(box.shape[:2], np.int64)
                box[spots], names[spots], limits[spots], groups[spots] = rows[here], ids[here], worst[here], roots[here]
                cosines = box @ box.transpose(0, 2, 1)
                filled = limits < 9
                new = (cosines > limits[:, :, None]) & filled[:, None, :] & (groups[:, :, None] != groups[:, None, :])
                g, a, b = np.nonzero(new)
                if len(g):
                    yield _edges(names[g, a], names[g, b], cosines[g, a, b])

    worst = lists.groupBy("src").agg(F.when(F.count(F.lit(1)) < LIST, -2.0).otherwise(F.min("cosine")).alias("worst")).withColumnRenamed("src", "id")
    known = vectors.join(worst, "id")
    members = lists.select(F.col("src").alias("owner"), F.col("dst").alias("id")).unionByName(worst.select(F.col("id").alias("owner"), "id"))
    gathered = members.join(known, "id").select("owner", "id", "worst", "vector", "root").repartition("owner").sortWithinPartitions("owner")
    return _best(lists.unionByName(gathered.mapInArrow(compare, "src long, dst long, cosine double"))).checkpoint()


def _picked(vectors: DataFrame) -> list[Row]:
    """At most AUDITED vectors, picked by a hash of their id."""
    order = F.xxhash64("id")
    picks = [r[0] for r in vectors.groupBy(F.pmod(order, F.lit(AUDITED))).agg(F.min(order)).select("min(xxhash64(id))").collect()]
    return vectors.where(order.isin(picks)).collect()


def _probes(vectors: DataFrame, threshold: float) -> DataFrame:
    """For each picked vector a new one, in a random direction from it and just near enough for a link."""
    rng, made = np.random.default_rng(1), []
    cosine = min(1.0, threshold + 1e-5)  # stored components may be rounded to single precision
    for r in _picked(vectors):
        unit = np.array(r["vector"], float) / np.linalg.norm(np.array(r["vector"], float))
        aside = rng.normal(size=len(unit))
        aside -= aside @ unit * unit
        if len(unit) > 1:
            unit = cosine * unit + (1 - cosine**2) ** 0.5 * aside / np.linalg.norm(aside)
        # Random 64-bit ids do not meet those of the table.
        made.append((name := int(rng.integers(-(2**63), 2**63 - 1)), unit.tolist(), name))
    frame = vectors.sparkSession.createDataFrame(made, "id long, vector array<double>, root long")
    return frame.withColumn("vector", F.col("vector").cast(vectors.schema["vector"].dataType))


def _near(vectors: DataFrame, threshold: float) -> DataFrame | None:
    """(a, b): links between vectors (id, vector, root) of different roots, up to LIST nearest for each.

    None if too few probes have found a link after MOST_ROUNDS.
    """
    probes = _probes(vectors, threshold).checkpoint()
    wanted, everything, lists = probes.count(), vectors.select("id", "vector", "root").unionByName(probes), None
    for turn in range(MOST_ROUNDS):
        first = _first_lists(everything, turn)
        lists = _improved(_best(lists.unionByName(first) if lists else first).checkpoint(), everything)
        links = lists.where(F.col("cosine") >= threshold)
        found = links.join(F.broadcast(probes.select(F.col("id").alias("src"))), "src", "left_semi").select("src").distinct().count()
        if found >= ENOUGH * wanted:
            names = F.broadcast(probes.select("id"))
            real = links.join(names, F.col("src") == F.col("id"), "left_anti").join(names, F.col("dst") == F.col("id"), "left_anti")
            return real.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    return None


def _representatives(grouped: DataFrame) -> DataFrame:
    """Some vectors of each group (id, vector, root) that can fill a list, from all its sides."""

    def sides(vectors: pa.Array) -> pa.Array:
        rows = units(vectors)
        planes = np.random.default_rng(rows.shape[1]).normal(size=(rows.shape[1], SIDES))
        return pa.array((rows @ planes > 0) @ (1 << np.arange(SIDES)), pa.int64())

    large = grouped.groupBy("root").count().where(F.col("count") >= LIST).select("root")
    some = Window.partitionBy("root", "side").orderBy(F.xxhash64("id"), "id")
    placed = grouped.join(large, "root", "left_semi").withColumn("side", F.arrow_udf(sides, "long")("vector"))
    return placed.withColumn("place", F.row_number().over(some)).where(F.col("place") <= EACH).select("id", "vector", "root")


def _areas(grouped: DataFrame, threshold: float) -> DataFrame | None:
    """(root, area): groups that may have links with each other share an area; None if the search fails."""
    # Twice the squared distance of a link: representatives need not be the nearest vectors of their groups.
    wide, chosen = 2 * threshold - 1, _representatives(grouped).checkpoint()
    areas, pairs = chosen.select("root").distinct().withColumn("area", F.col("root")), None
    while True:
        now = chosen.join(areas, "root").select("id", "vector", F.col("area").alias("root"))
        new = _near(now, wide)
        if new is None or (new := new.checkpoint()).isEmpty():
            return areas if new is not None else None
        of = chosen.select("id", "root")
        new = new.join(of.toDF("a", "ra"), "a").join(of.toDF("b", "rb"), "b").select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct()
        pairs = (pairs.unionByName(new) if pairs else new).checkpoint()
        merged = components(pairs).select(F.col("node").alias("root"), F.col("root").alias("merged"))
        areas = areas.select("root").join(merged, "root", "left").select("root", F.coalesce("merged", "root").alias("area")).checkpoint()


def _audit(vectors: DataFrame, threshold: float) -> dict[int, int]:
    """For at most AUDITED vectors, how many others link with them, copies included."""
    rows = _picked(vectors)
    by_size: dict[int, tuple[list, list]] = {}
    for r in rows:
        ids, found = by_size.setdefault(len(r["vector"]), ([], []))
        ids.append(r["id"]), found.append(np.array(r["vector"], float) / np.linalg.norm(np.array(r["vector"], float)))
    shared = vectors.sparkSession.sparkContext.broadcast({k: (np.array(i), np.array(v)) for k, (i, v) in by_size.items()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column(1)])
            for size, (ids, asked) in shared.value.items():
                part = batch.filter(pa.array(lengths == size)) if batch.num_rows else batch
                if part.num_rows:
                    near = (units(part.column(1)) @ asked.T >= threshold) & (part.column(0).to_numpy()[:, None] != ids)
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(part.column(2).to_numpy() @ near)], ["id", "links"])

    found = vectors.select("id", "vector", "copies").mapInArrow(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    return {r["id"]: r["links"] for r in found.collect()}


def _counts(grouped: DataFrame, threshold: float) -> DataFrame:
    """(id, other, links) from (id, vector, copies, root, area), where areas are compared whole.

    Rows without ``other`` have the links of a vector; the rest are pairs of groups that link.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, 3):
            keys = np.stack([table.column(k).to_numpy().astype(np.int64) for k in range(3)])
            starts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0)]))
            for start, end in zip(starts, np.append(starts[1:], table.num_rows)):
                part = table.slice(start, end - start)
                own, ids, roots = (part.column(k).to_numpy() for k in (3, 4, 5))
                rows, copies, (low, high) = units(part.column(6).combine_chunks()), part.column(7).to_numpy(), keys[1:, start]
                left = np.flatnonzero(own == low)
                right = left if low == high else np.flatnonzero(own != low)
                right = right[np.argsort(roots[right], kind="stable")]
                groups, first = np.unique(roots[right], return_index=True)
                links, back, pairs = np.zeros(len(left), np.int64), np.zeros(len(right), np.int64), set()
                for k in range(0, len(left) if len(right) else 0, 512):
                    here = left[k : k + 512]
                    near = (rows[here] @ rows[right].T >= threshold) & (ids[here][:, None] != ids[right])
                    links[k : k + 512] = near @ copies[right]
                    back += copies[here] @ near
                    a, b = np.nonzero(np.logical_or.reduceat(near, first, axis=1))
                    pairs.update((x, y) for x, y in zip(roots[here][a].tolist(), groups[b].tolist()) if x != y)
                yield found(ids[left], None, links)
                if low != high:
                    yield found(ids[right], None, back)
                if pairs:
                    yield found(*np.array(sorted(pairs), np.int64).T, np.zeros(len(pairs), np.int64))

    def found(ids: np.ndarray, other: np.ndarray | None, links: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.nulls(len(ids), pa.int64()) if other is None else pa.array(other), pa.array(links)], ["id", "other", "links"])

    sizes = grouped.groupBy("area").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = grouped.join(sizes, "area").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keyed = pairs.select("area", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "root", "vector", "copies")
    ordered = keyed.repartition("area", "low", "high").sortWithinPartitions("area", "low", "high")
    return ordered.mapInArrow(compare, "id long, other long, links long").groupBy("id", "other").agg(F.sum("links").alias("links")).checkpoint()


def _linked(grouped: DataFrame, threshold: float) -> DataFrame:
    """(id, root, n_links) of the vectors in ``grouped``, as ``_counts`` takes them, with groups that link joined."""
    counts = _counts(grouped, threshold)
    joined = components(counts.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    whole = grouped.select("id", "root").join(joined.select(F.col("node").alias("root"), F.col("root").alias("lowest")), "root", "left")
    return whole.select("id", F.coalesce("lowest", "root").alias("root")).join(counts.where("other is null").select("id", F.col("links").alias("n_links")), "id").checkpoint()


def link_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (smallest id reachable by links), kept.

    Vectors that are null, empty or zero, or hold a null or non-finite component, link with nothing, and
    so do vectors of different lengths. Rows must have an id of their own: of rows that share one, one
    is compared and all get its result. Rows without an id have no links and no component. An empty
    table gives an empty result.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    usable_rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).dropDuplicates(["id"]).checkpoint()
    vectors = usable_rows.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    near = _near(vectors.withColumn("root", F.col("id")), threshold)
    groups = components(near if near is not None else vectors.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0))
    groups = groups.withColumnRenamed("node", "id").checkpoint()
    true, found = _audit(vectors, threshold), None
    if near is not None:
        grouped = vectors.join(groups, "id")
        areas = None if groups.isEmpty() else _areas(grouped, threshold)
        if areas is not None:
            found = _linked(grouped.join(areas, "root", "left").withColumn("area", F.coalesce("area", "root")), threshold)
        elif groups.isEmpty():
            found = groups.select("id", "root", F.lit(0).cast("long").alias("n_links"))
        # Of few links, some may be missing by chance.
        wanted = sum(true.values())
        if found is not None and wanted - found.where(F.col("id").isin(list(true))).agg(F.coalesce(F.sum("n_links"), F.lit(0))).first()[0] > (1 - ENOUGH) * wanted + 3:
            found = None
    if found is None:
        whole = vectors.join(groups, "id", "left").withColumn("root", F.coalesce("root", "id")).withColumn("area", F.size("vector").cast("long"))
        found = _linked(whole, threshold)
    same = usable_rows.join(vectors.select("vector", F.col("id").alias("same"), "copies"), "vector").select("id", "same", "copies")
    placed = same.join(found.withColumnRenamed("id", "same"), "same", "left").select(
        "id", F.coalesce("root", "same").alias("root"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("id").join(placed, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "id").alias("component_id"), (F.coalesce("root", "id") == F.col("id")).alias("kept")
    )
