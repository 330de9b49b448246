"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its distinct word shingles. Documents with equal sets are one class
from the start. Every class has a signature of minimum hashes, cut into ``TREES`` keys; each
key gives one sorted order of all classes, which is a prefix tree laid out flat. Classes that
follow each other there share the longest prefixes, and they become candidates as long as
they share at least ``SHARED`` hashes. In a region where more than ``WINDOW`` classes share
a prefix, the closest in the order are compared first, so the search goes as deep as the
region is dense. Every candidate is confirmed on the full sets before it links two classes.

Classes with many candidates first confirm their most similar ones, which joins most dense
groups. In a second pass over these classes the sorted orders carry their full sets, so that
every candidate that still lies between different groups is compared where it is found, and
only links leave the task.

Where a region of more than ``WINDOW`` classes still holds several groups, as with pages of one
long template, the links that remain between them are found by their rarest shingles, which
misses none.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise.llm.components import stars
from pollwise.llm.storage import Workspace
from pollwise.llm.textbytes import LOWER, Block, blocks, mix, row_of, span_hashes, words

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
TREES = 16
KEY_HASHES = 8
SHARED = 2
WINDOW = 1000
CODE_BYTES = 64
#: Share of equal code bytes below which a pair of the wanted similarity is all but impossible.
LEAST_ALIKE = 0.45
FIRST_CONFIRMED = 3
FILTER_BITS = 1 << 25
#: Bytes of the sorted orders that are searched at a time.
SLICE_BYTES = 1 << 24

_draw = np.random.default_rng(11)
_SALTS = _draw.integers(0, 1 << 32, TREES * KEY_HASHES, dtype=np.uint32)
_FACTORS = _draw.integers(0, 1 << 31, TREES * KEY_HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(block: Block) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text, letters A-Z in lower case.

    A text of fewer words than a shingle has its whole sequence as the only one."""
    block = block._replace(data=LOWER[block.data])
    found = words(block)
    hashes = span_hashes(block.data, found.starts, found.ends)
    of = row_of(found.first)
    begin, end = found.first[of], found.first[of + 1]
    at = np.arange(len(of))
    at = at[(at + SHINGLE_WORDS <= end) | (at == begin)]
    end = end[at]
    value = np.zeros(len(at), np.uint64)
    for place in range(SHINGLE_WORDS):
        word = np.where(at + place < end, hashes[np.minimum(at + place, len(hashes) - 1)], 0)
        value = mix(value + word)
    cut = np.searchsorted(at, found.first)
    return [np.unique(value[a:b]) for a, b in zip(cut[:-1], cut[1:], strict=True)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minimum hashes of non-empty sets, one row each."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    first = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), len(_SALTS)), np.uint32)
    for i, (salt, factor) in enumerate(zip(_SALTS, _FACTORS, strict=True)):
        out[:, i] = np.minimum.reduceat((values ^ salt) * factor, first)
    return out


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            sets = shingle_sets(block)
            held = [i for i, x in enumerate(sets) if len(x)]
            keys: list[bytes | None] = [None] * len(sets)
            names, codes = keys.copy(), keys.copy()
            if held:
                signed = signatures([sets[i] for i in held])
                low = signed[:, ::signed.shape[1] // CODE_BYTES].astype(np.uint8)
                for i, hashes, code in zip(held, signed.astype(">u4"), low, strict=True):
                    keys[i], codes[i] = hashes.tobytes(), code.tobytes()
                    names[i] = hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(sets)), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array(names, pa.binary()), pa.array(keys, pa.binary()), pa.array(codes, pa.binary())],
                ["id", "n_shingles", "set", "keys", "code"])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            sets = shingle_sets(block)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(sets)),
                 pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)], dtype=np.int32), np.concatenate(sets).view(np.int64))],
                ["id", "shingles"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the shingle list in the last column by its bytes, as the sorted orders carry it."""
    for batch in batches:
        sets = [x.values.to_numpy().tobytes() for x in batch.column("code")]
        yield pa.record_batch([*batch.columns[:-1], pa.array(sets, pa.binary())], batch.schema.names)


def _links(sets: list[bytes], region: np.ndarray, component: np.ndarray, old: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows (later, earlier) of similar sets of different components in one region, where the
    later one is at ``old`` or after it. A row's shingles are marked once and counted in all
    sets before it at a stroke."""
    size = np.array([len(x) // 8 for x in sets])
    begin = np.concatenate([[0], np.cumsum(size)])
    shingle = np.unique(np.frombuffer(b"".join(sets), np.int64), return_inverse=True)[1]
    mark = np.zeros(int(shingle.max()) + 1, np.uint32)
    first = np.maximum(np.searchsorted(region, region), np.arange(len(region)) - WINDOW)
    later, earlier = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(old, len(sets)):
        lo = int(first[i])
        if (component[lo:i] == component[i]).all():
            continue
        own = shingle[begin[i]:begin[i + 1]]
        mark[own] = 1
        both = np.add.reduceat(mark[shingle[begin[lo]:begin[i]]], begin[lo:i] - begin[lo]).astype(np.int64)
        mark[own] = 0
        alike = 100 * both >= SIMILARITY_PERCENT * (size[i] + size[lo:i] - both)
        found = lo + np.flatnonzero(alike & (component[lo:i] != component[i]))
        later.append(np.full(len(found), i))
        earlier.append(found)
    return np.concatenate(later), np.concatenate(earlier)


_FOUND = "a long, b long, side int, key binary, code binary, id long, component long"


def _neighbours(batches: Iterator[pa.RecordBatch], confirmed: int | None, sides: bool) -> Iterator[pa.RecordBatch]:
    """Candidates among sorted rows (key, code, id, component): rows with (a, b) are pairs of
    different components, rows with ``a`` alone are classes with more candidates than
    ``confirmed``. If that is None, ``code`` holds full sets and the pairs are links. With ``sides``, the rows that may have neighbours in partitions before or
    after are returned too: those at the start of partition p as side 2p, those at its end as 2p + 1."""
    width = 1 + 4 * SHARED
    task = TaskContext.get().partitionId() if sides else 0
    held: pa.Table | None = None
    opening: list[pa.Table] = []
    open_prefix = b""

    def rows(table: pa.Table, side: int) -> pa.RecordBatch:
        none = pa.nulls(len(table), pa.int64())
        return pa.record_batch([none, none, pa.array(np.full(len(table), side, np.int32)), *(table[c].combine_chunks() for c in ("key", "code", "id", "component"))],
                               ["a", "b", "side", "key", "code", "id", "component"])

    for batch in batches:
        step = max(1, min(2000, len(batch) * SLICE_BYTES // max(batch.nbytes, 1)))
        for start in range(0, len(batch), step):
            new = pa.Table.from_batches([batch.slice(start, step)])
            if not len(new):
                continue
            table = new if held is None else pa.concat_tables([held, new])
            n, old = len(table), len(table) - len(new)
            key = np.frombuffer(b"".join(table["key"].to_pylist()), np.uint8).reshape(n, -1)
            ids, component = table["id"].to_numpy(), table["component"].to_numpy()
            region = np.concatenate([[0], np.cumsum((key[1:, :width] != key[:-1, :width]).any(axis=1))])
            if sides and sum(map(len, opening)) < WINDOW:
                open_prefix = open_prefix or key[0, :width].tobytes()
                same = (key[old:, :width] == np.frombuffer(open_prefix, np.uint8)).all(axis=1)
                if same.any():
                    opening.append(new.slice(0, min(int(same.sum()), WINDOW - sum(map(len, opening)))))
            later, earlier, alike = [], [], []
            if confirmed is None:
                i, j = _links(table["code"].to_pylist(), region, component, old)
                later, earlier, alike = [i], [j], [np.ones(len(i))]
            else:
                code = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8).reshape(n, -1)
            active = np.arange(old, n if confirmed else old)
            for back in range(1, min(WINDOW, n - 1) + 1):
                active = active[active >= back]
                active = active[region[active - back] == region[active]]
                if not len(active):
                    break
                apart = active[component[active] != component[active - back]]
                share = (code[apart] == code[apart - back]).mean(axis=1)
                good = share >= LEAST_ALIKE
                later.append(apart[good])
                earlier.append(apart[good] - back)
                alike.append(share[good])
            if later:
                i, j, share = map(np.concatenate, (later, earlier, alike))
                order = np.lexsort((-share, i))
                i, j = i[order], j[order]
                place = np.arange(len(i)) - np.searchsorted(i, i)
                take = np.full(len(i), True) if confirmed is None else place < confirmed
                a, b = ids[i[take]], ids[j[take]]
                crowded = np.unique(np.concatenate([ids[i[~take]], ids[j[~take]]]))
                total = len(a) + len(crowded)
                none = pa.nulls(total, pa.binary())
                yield pa.record_batch([
                    pa.array(np.concatenate([np.minimum(a, b), crowded])),
                    pa.array(np.concatenate([np.maximum(a, b), crowded]), mask=np.arange(total) >= len(a)),
                    pa.nulls(total, pa.int32()), none, none, pa.nulls(total, pa.int64()), pa.nulls(total, pa.int64())],
                    ["a", "b", "side", "key", "code", "id", "component"])
            last = int(np.searchsorted(region, region[-1]))
            held = table.slice(max(last, n - WINDOW))
    if sides and held is not None:
        yield rows(held, 2 * task + 1)
        yield rows(pa.concat_tables(opening), 2 * task)


def _borders(edges: DataFrame) -> DataFrame:
    """The sides that meet at each border (side, border). The start of a partition meets the ends
    of as many partitions before it as its region spans, until they hold ``WINDOW`` rows."""
    region = F.first(F.substring("key", 1, 1 + 4 * SHARED))
    ends = {r.side: (bytes(r.region), r.n) for r in edges.groupBy("side").agg(region.alias("region"), F.count(F.lit(1)).alias("n")).collect()}
    parts = sorted(side // 2 for side in ends if side % 2)
    meet = []
    for at, part in enumerate(parts):
        before, rows = [], 0
        for other in reversed(parts[:at]):
            if rows >= WINDOW or ends[2 * other + 1][0] != ends[2 * part][0]:
                break
            before.append((2 * other + 1, part))
            rows += ends[2 * other + 1][1]
        if before:
            meet += [(2 * part, part), *before]
    text = json.dumps([{"side": side, "border": border} for side, border in meet])
    return edges.sparkSession.range(1).select(F.inline(F.from_json(F.lit(text), "array<struct<side int, border int>>")))


def _candidates(classes: DataFrame, confirmed: int | None, work: Workspace) -> DataFrame:
    """Candidates or links within ``classes`` (id, keys, code, component), as ``_neighbours`` gives them."""
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    size = 4 * KEY_HASHES
    order = ["key", "id"]
    rows = (classes.select("id", "component", "keys", "code", tree.alias("tree"))
            .select(F.concat(F.unhex(F.lpad(F.hex("tree"), 2, "0")), F.substring("keys", F.col("tree") * size + 1, F.lit(size))).alias("key"),
                    "code", "id", "component"))
    tasks = int(work.spark.conf.get("spark.sql.shuffle.partitions"))
    found = work.save(rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
                      .mapInArrow(partial(_neighbours, confirmed=confirmed, sides=True), _FOUND), "candidates")
    edges = found.where("side is not null")
    borders = (edges.join(F.broadcast(_borders(edges)), "side").repartition("border").sortWithinPartitions("border", *order)
               .select("key", "code", "id", "component")
               .mapInArrow(partial(_neighbours, confirmed=confirmed, sides=False), _FOUND))
    return found.where("side is null").union(borders).select("a", "b").distinct()


def _probably_in(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows whose ``id`` is in ``wanted``, and a few others, without moving the rows.

    The ids are marked in a bitmap of ``FILTER_BITS`` hash places. Its size is fixed, so it is
    sent to every task however many ids there are; the more of them, the more others pass."""
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    marks = (wanted.groupBy(F.bitmap_bucket_number(place).alias("_bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits")))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return (rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "_bucket")
            .where(marked).select(rows.columns))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("other"))
    both = F.size(F.array_intersect("one", "other"))
    return (pairs.join(first, "a").join(second, "b")
            .where(100 * both >= SIMILARITY_PERCENT * (F.size("one") + F.size("other") - both)).select("a", "b"))


def _overfull(classes: DataFrame) -> DataFrame:
    """The ``classes`` (id, keys, component) in regions of several groups that are too large for
    each class to meet all others. Regions go by their hash, so a few more may be returned."""
    hashes = [F.xxhash64(F.lit(tree), F.substring("keys", 4 * KEY_HASHES * tree + 1, 4 * SHARED)) for tree in range(TREES)]
    rows = classes.select("id", "component", F.explode(F.array(*hashes)).alias("region"))
    large = (rows.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("least"), F.max("component").alias("most"))
             .where((F.col("n") > WINDOW + 1) & (F.col("least") != F.col("most"))))
    return rows.join(large, "region", "left_semi").select("id", "component").distinct()


def _rare_pairs(sets: DataFrame, work: Workspace) -> DataFrame:
    """Pairs (a, b) of different components among ``sets`` (id, component, shingles), with all
    that are similar enough.

    With shingles in one order from rare to common, the first that two sets share bounds what
    they can share in all. For similar sets it therefore lies in the first quarter of the larger
    set and the first seventh of the smaller one (at 75 %), where common shingles are seldom.
    Sets of a shingle's most frequent component are not paired with each other.
    """
    most, differ = SIMILARITY_PERCENT, 100 - SIMILARITY_PERCENT
    rows = sets.select("id", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    known = (rows.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("shingle").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("components"),
                                     F.max(F.struct("n", "component"))["component"].alias("main")))
    place = F.row_number().over(Window.partitionBy("id").orderBy("n", "shingle")) - 1
    starts = work.save(rows.join(known, "shingle").withColumn("place", place)
                       .where((100 * F.col("place") <= differ * F.col("size")) & (F.col("components") > 1))
                       .select("shingle", "id", "component", "size", "place", (F.col("component") == F.col("main")).alias("main")), "starts")
    small = starts.where((100 + most) * F.col("place") <= differ * F.col("size")).select("shingle", F.struct("*").alias("x"))
    large = starts.select("shingle", F.struct("*").alias("y"))
    size = F.col("x.size") + F.col("y.size")
    shared = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    fits = ((F.col("x.component") != F.col("y.component")) & (F.col("x.size") <= F.col("y.size"))
            & ((100 + most) * shared >= most * size))
    pairs = (small.join(large.where("not y.main"), "shingle").where(fits)
             .union(small.where("not x.main").join(large.where("y.main"), "shingle").where(fits)))
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def near_copy_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Returns ``key``, ``n_shingles``, ``component_id`` (the group's smallest key) and ``kept``
    (true for that document). Null and wordless texts have no shingles and stay alone.
    Repeated rows of one document give repeated rows. ``key`` must be a non-null integer.
    """
    work = Workspace(docs.sparkSession, "near-copies")
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    described = work.save(texts.mapInArrow(_described, "id long, n_shingles long, set binary, keys binary, code binary"), "described")
    classes = work.save(described.where("n_shingles > 0").groupBy("set")
                        .agg(F.min("id").alias("id"), F.first("keys").alias("keys"), F.first("code").alias("code")), "classes")

    found = work.save(_candidates(classes.withColumn("component", F.col("id")), FIRST_CONFIRMED, work), "found")
    wanted = found.select(F.explode(F.array("a", "b")).alias("id")).where("id is not null").distinct()
    sets = work.save(_probably_in(texts, wanted).mapInArrow(_listed, "id long, shingles array<long>"), "sets")
    links = work.save(_linked(found.where("b is not null"), sets), "links")
    groups = stars(links, work)

    crowded = found.where("b is null").select(F.col("a").alias("id"))
    if not crowded.isEmpty():
        open_ = (classes.join(crowded, "id", "left_semi").join(groups.withColumnRenamed("node", "id"), "id", "left")
                 .join(sets.dropDuplicates(["id"]), "id")
                 .select("id", "keys", F.coalesce("component", "id").alias("component"), F.col("shingles").alias("code")))
        packed = open_.mapInArrow(_packed, "id long, keys binary, component long, code binary")
        links = _candidates(work.save(packed, "crowded"), None, work)
        groups = stars(links.union(groups.select("node", "component")), work)

    placed = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select("id", "keys", F.coalesce("component", "id").alias("component"))
    overfull = work.save(_overfull(placed), "overfull")
    if not overfull.isEmpty():
        listed = _probably_in(texts, overfull.select("id")).mapInArrow(_listed, "id long, shingles array<long>")
        sets = work.save(listed.dropDuplicates(["id"]).join(overfull, "id"), "sets")
        links = _linked(_rare_pairs(sets, work), sets)
        groups = stars(links.union(groups.select("node", "component")), work)

    ids = classes.select("set", F.col("id").alias("node")).join(groups, "node", "left")
    whole = described.select("id", "n_shingles", "set").join(
        ids.select("set", F.coalesce("component", "node").alias("component_id")), "set", "left")
    component = F.coalesce("component_id", "id")
    return whole.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"),
                        (F.col("id") == component).alias("kept"))
