"""How far the word use of sources diverges, within each language.

Terms are counted by Arrow's own functions inside the tasks: texts are lower-cased, split at
everything that is no letter, the terms are numbered by a dictionary, and a hash aggregate
counts them per source. Spark adds up these partial counts. They are then dealt out again in
columnar shards, each with the counts of some of a language's terms in all its sources, and
every shard adds its part to the distance of each pair of sources.

Shares are whole numbers of billionths, smoothed so that no term has none, and all sums are
exact. They therefore don't depend on the order or number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise.llm.storage import Workspace

#: Terms are runs of ASCII letters and characters outside ASCII; this is what lies between them.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 30
SMOOTHING = 5
TERMS_SHOWN = 50
#: Partial counts a task holds before it hands them on.
HELD_COUNTS = 1_000_000
#: Counts of terms by source in a shard, if all languages have equally many.
SHARD_COUNTS = 100_000

_GROUP = ["lang", "source"]
_COUNTS = "lang string, source string, term string, n long, documents long"


def _numbered(column: pa.Array) -> pa.DictionaryArray:
    found = column.dictionary_encode()
    return found.combine_chunks() if isinstance(found, pa.ChunkedArray) else found


def _partial_counts(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of every term in each (lang, source); a null term stands for the group itself."""
    split = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), BETWEEN_TERMS)
    row, terms = pc.list_parent_indices(split), pc.list_flatten(split)
    filled = pc.not_equal(terms, "")
    row, terms = row.filter(filled), _numbered(terms.filter(filled))
    each = pa.table({"row": row, "term": terms.indices}).group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
    groups = [_numbered(batch.column(c)) for c in _GROUP]
    keyed = pa.table({
        **{c: g.indices.take(each["row"]) for c, g in zip(_GROUP, groups, strict=True)},
        "term": each["term"], "n": each["count_all"]}).group_by([*_GROUP, "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
    occur = pa.table({c: batch.column(c) for c in _GROUP}).group_by(_GROUP, use_threads=False).aggregate([])
    names = ["lang", "source", "term", "n", "documents"]
    counted = pa.Table.from_arrays([
        *(g.dictionary.take(keyed[c]) for c, g in zip(_GROUP, groups, strict=True)), terms.dictionary.take(keyed["term"]),
        keyed["n_sum"], keyed["n_count"]], names)
    zeros = pa.array(np.zeros(len(occur), np.int64))
    return pa.concat_tables([counted, pa.Table.from_arrays([*(occur[c] for c in _GROUP), pa.nulls(len(occur), pa.string()), zeros, zeros], names)])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for batch in batches:
        step = max(1, len(batch) * (16 << 20) // max(batch.nbytes, 1))  # about 16 MB of text at a time
        for start in range(0, len(batch), step):
            held.append(_partial_counts(batch.slice(start, step)))
            if sum(map(len, held)) > HELD_COUNTS:
                held = [_merged(held)]
                if len(held[0]) > HELD_COUNTS // 2:
                    yield from held.pop().to_batches()
    if held:
        yield from _merged(held).to_batches()


def _merged(tables: list[pa.Table]) -> pa.Table:
    total = pa.concat_tables(tables).group_by([*_GROUP, "term"], use_threads=False).aggregate([("n", "sum"), ("documents", "sum")])
    return total.select([*_GROUP, "term", "n_sum", "documents_sum"]).rename_columns([*_GROUP, "term", "n", "documents"])


def billionths(count: np.ndarray, total: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (count + SMOOTHING) / (total + SMOOTHING * terms)), three digits at a time,
    which stays exact up to totals of 9 * 10**15."""
    whole = total + SMOOTHING * terms
    rest, share = count + SMOOTHING, np.zeros(np.broadcast(count, whole).shape, np.int64)
    for _ in range(3):
        digits, rest = np.divmod(1000 * rest, whole)
        share = 1000 * share + digits
    return 1 + share


_FOUND = "lang string, source string, part string, item string, value long"


def _diverge(key: tuple, rows: pa.Table, shown: int) -> pa.Table:
    """One shard's part of every pair's distance, and its terms that each source prefers most.

    ``rows`` hold counts (source, term, n), and for every source of the language, and for the
    language itself as null, a row without term but with its ``total`` and number of ``terms``."""
    lang = key[0].as_py()
    bare = pc.is_null(rows["term"])
    groups = rows.filter(bare).sort_by("source")  # null, the language, comes last
    counts = rows.filter(pc.invert(bare))
    source, term = _numbered(counts["source"]), _numbered(counts["term"])
    names = groups["source"]
    table = np.zeros((len(groups), len(term.dictionary)), np.int64)
    place = pc.index_in(source.dictionary, value_set=names.combine_chunks()).to_numpy()
    table[place[source.indices.to_numpy()], term.indices.to_numpy()] = counts["n"].to_numpy()
    table[-1] = table[:-1].sum(axis=0)
    share = billionths(table, groups["total"].to_numpy()[:, None], groups["terms"].to_numpy()[:, None])
    out = []

    def add(i: int, part: str, items: pa.Array, values: np.ndarray) -> None:
        n = len(values)
        out.append(pa.Table.from_arrays([pa.array([lang] * n, pa.string()), pa.array([names[i].as_py()] * n, pa.string()), pa.array([part] * n, pa.string()),
                                         items, pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"]))

    for i in range(len(groups) - 1):
        others = np.delete(np.arange(len(groups) - 1), i)
        apart = np.array([np.abs(share[i] - share[j]).sum() for j in others], np.int64)
        add(i, "pair", names.combine_chunks().take(pa.array(others)), apart)
        more = np.flatnonzero((table[i] > 0) & (share[i] > share[-1]))
        chosen = pa.table({"item": term.dictionary.take(pa.array(more)), "value": (share[i] - share[-1])[more]})
        first = chosen.take(pc.sort_indices(chosen, [("value", "descending"), ("item", "ascending")])[:shown])
        add(i, "term", first["item"], first["value"].to_numpy())
    return pa.concat_tables(out)


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  least_documents: int = LEAST_DOCUMENTS, shown: int = TERMS_SHOWN) -> DataFrame:
    """Compare the sources of each language by the terms that occur in ``least_documents`` of its documents.

    Returns (lang, source, part, item, value, rank). Part ``pair`` has the distance to each
    other source of the language: the difference of their shares, in billionths, summed over
    all kept terms. Part ``term`` has the ``shown`` terms that the source prefers most over its
    language. Null texts, languages and sources count as ''. Repeated rows count repeatedly.
    A language with one source has no pairs; without kept terms all distances are 0.
    """
    work = Workspace(docs.sparkSession, "source-audit")
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = work.save(rows.mapInArrow(_count, _COUNTS).groupBy(*_GROUP, "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "counts")
    terms = (counts.where("term is not null").groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
             .where(F.col("documents") >= least_documents).select("lang", "term"))
    kept = work.save(counts.join(terms, ["lang", "term"]).select(*_GROUP, "term", "n"), "kept")

    size = kept.groupBy("lang").agg(F.countDistinct("term").alias("terms"))
    totals = kept.groupBy(*_GROUP).agg(F.sum("n").alias("total"))
    sources = (counts.where("term is null").select(*_GROUP).join(totals, _GROUP, "left").join(size, "lang", "left")
               .select(*_GROUP, F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms")))
    languages = sources.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    shards = 1 + kept.count() // SHARD_COUNTS
    every = sources.union(languages.select("lang", F.lit(None).cast("string"), "total", "terms"))
    nothing = F.lit(0).cast("long")
    heads = every.select("lang", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "source",
                         F.lit(None).cast("string").alias("term"), nothing.alias("n"), "total", "terms")
    dealt = kept.select("lang", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int").alias("shard"), "source", "term", "n",
                        nothing.alias("total"), nothing.alias("terms"))
    found = heads.union(dealt).groupBy("lang", "shard").applyInArrow(lambda key, rows: _diverge(key, rows, shown), _FOUND)
    summed = found.groupBy(*_GROUP, "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy(*_GROUP, "part").orderBy(F.desc("value"), "item")
    return (summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= shown))
            .select(*_GROUP, "part", "item", "value", "rank"))
