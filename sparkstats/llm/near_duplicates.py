"""Set-similarity join of documents on word shingles, by rare-first prefix filtering.

Two documents are linked when the Jaccard similarity of their five-word shingle
sets reaches a threshold t. Shingles are ordered rarest first; two sets can only
be that similar if their prefixes (the first n - ceil(t n) + 1 shingles) share
one. Documents are joined on prefix shingles, pruned by length and position,
then by a bound on what the rest of the sets can share, and each remaining pair is verified on
the whole sets once.

Large groups of copies never expand into all pairs: equal sets are one document
from the start; documents are first paired with a few representatives of the
prefix shingles they have; all other pairs are then formed just between
documents that are not connected yet. No link between different groups is lost, so the
connected components are those of the full similarity join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkstats.llm.tables import collected, discard, read_corpus, release_shuffles, stored, written

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
#: Shingle frequencies are kept in this many counters (2 ** bits), so their table has a fixed size whatever the corpus.
FREQUENCY_BITS = 20
#: Documents to verify are found again in the corpus through a bitmap of this many bits (2 ** bits): 1 MB.
BITMAP_BITS = 23

#: Of the representatives it meets, a document is first compared with those it shares most prefix shingles with.
HUBS = 3
#: The copies of one text are spread over so many keys.
COPY_PARTS = 64

_PRIME = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles; with fewer words than ``width``, the whole sequence is one.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(width, len(h))
    out = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        out = (out ^ h[i : len(h) - width + 1 + i]) * _PRIME
        out ^= out >> np.uint64(29)
    return np.unique(out)


def outline(hashes: np.ndarray) -> bytes:
    """How many of a set's hashes fall into each of 2 ** k equal parts of the hash range, about four each."""
    bits = max(0, (len(hashes) // 4).bit_length())
    return np.bincount((hashes >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64), minlength=1 << bits).astype(np.uint8).tobytes()


def shared_at_most(x: bytes, y: bytes) -> int:
    """An upper bound, from two outlines, on what their sets have in common."""
    a, b = np.frombuffer(x, np.uint8).astype(np.int64), np.frombuffer(y, np.uint8).astype(np.int64)
    parts = min(len(a), len(b))
    return int(np.minimum(a.reshape(parts, -1).sum(1), b.reshape(parts, -1).sum(1)).sum())


def _needed(total: int, percent: int) -> int:
    """The overlap from which two sets of ``total`` shingles together are similar."""
    return -(-percent * total // (100 + percent))


def _frequencies(docs: DataFrame) -> np.ndarray:
    """Documents per shingle bucket over the whole corpus, on a log2 scale (one byte per bucket)."""
    shift = np.uint64(64 - FREQUENCY_BITS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, (shingles(text) >> shift).astype(np.int64), 1)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": found.astype(np.int32), "n": total[found]})

    counts = docs.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    levels = collected(counts.select("bucket", F.log2("n").cast("byte").alias("level")))  # at most 2 ** FREQUENCY_BITS rows
    out = np.zeros(1 << FREQUENCY_BITS, np.uint8)
    out[levels["bucket"].to_numpy(np.int64)] = levels["level"]
    return out


def shingle_prefixes(docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Per document: n_shingles, a digest of the whole set, and the rarest shingles that a similar set must share one of."""
    spark = docs.sparkSession
    levels = spark.sparkContext.broadcast(_frequencies(docs))
    shift = np.uint64(64 - FREQUENCY_BITS)

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                s = shingles(text)
                n = len(s)
                order = np.argsort(levels.value[(s >> shift).astype(np.int64)], kind="stable")  # ties by hash: s is sorted
                first = s[order[: n - (percent * n + 99) // 100 + 1]] if n else s
                mixed = (s ^ (s >> np.uint64(31))) * _PRIME
                rows.append((doc_id, n, int(np.bitwise_xor.reduce(s).view(np.int64)) if n else 0, int(mixed.sum().view(np.int64)) if n else 0, first.view(np.int64), outline(s)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "digest", "digest2", "prefix", "outline"])

    return docs.select("doc_id", "text").mapInPandas(prefixes, "doc_id long, n int, digest long, digest2 long, prefix array<long>, outline binary")


def _shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the documents in ``ids``; a fixed-size bitmap keeps most other texts from being shuffled."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(1 << BITMAP_BITS))
    words = ids.select(bit.alias("b")).groupBy((F.col("b") / 64).cast("int").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(b % 64 as int))")).alias("bits"))
    found = collected(words)  # at most 2 ** (BITMAP_BITS - 6) rows
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bitmap[found["word"].to_numpy(np.int64)] = found["bits"]
    bits = docs.sparkSession.sparkContext.broadcast(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[bits.value[batch["bit"].to_numpy(np.int64)] == 1]
            found = pd.Series([shingles(t).view(np.int64) for t in batch["text"]], index=batch.index, dtype=object)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": found})

    found_sets = docs.select("doc_id", "text", bit.alias("bit")).mapInPandas(sets, "doc_id long, shingles array<long>")
    return found_sets.join(ids.select("doc_id"), "doc_id", "left_semi")


def _verified(docs: DataFrame, sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar, each once: first by the outlines in ``sets`` (the suffix filter), then on the whole sets."""

    def plausible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [shared_at_most(x, y) >= _needed(n + m, percent) for x, y, n, m in zip(batch["x"], batch["y"], batch["n"], batch["m"])]
            yield batch.loc[keep, ["a", "b"]]

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(batch["x"], batch["y"])]
            keep = [100 * k >= percent * (len(x) + len(y) - k) for k, x, y in zip(both, batch["x"], batch["y"])]
            yield batch.loc[keep, ["a", "b"]]

    left, right = (sets.select(F.col("doc_id").alias(i), F.col("outline").alias(x), F.col("n").alias(n)) for i, x, n in (("a", "x", "n"), ("b", "y", "m")))
    pairs = stored(pairs.distinct().join(left, "a").join(right, "b").mapInPandas(plausible, "a long, b long").distinct(), "candidate-pairs")
    release_shuffles(docs.sparkSession)
    path = written(_shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()), "shingle-sets")
    whole = docs.sparkSession.read.parquet(path)
    left, right = (whole.select(F.col("doc_id").alias(i), F.col("shingles").alias(x)) for i, x in (("a", "x"), ("b", "y")))
    links = stored(pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInPandas(similar, "a long, b long"), "links")
    discard(docs.sparkSession, path)
    release_shuffles(docs.sparkSession)
    return links


def connected_components(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) for every document in ``links`` (a, b): the smallest id reachable.

    Alternates large-star and small-star steps: each step points neighbours at
    the smallest id in sight, so the number of rounds grows with the logarithm
    of a component's size. Every step is a keyed aggregation and join.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct(F.col("u"), F.col("m").alias("v")))).alias("e"))
        edges = stored(small.select("e.*").where("u != v").distinct(), "edges")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.groupBy("u").agg(F.min("v").alias("v")).select(F.col("u").alias("doc_id"), F.col("v").alias("component_id")).union(edges.select("v", "v").distinct())
        before = now


def _with_components(shared: DataFrame, links: DataFrame) -> DataFrame:
    found = connected_components(links)
    return shared.join(found, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))


def similarity_links(docs: DataFrame, sets: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Links (a, b) that connect exactly the documents connected by the full similarity join.

    ``sets`` holds shingle_prefixes() of documents with distinct sets.
    """
    tokens = sets.where("n > 0").select("doc_id", "n", F.posexplode("prefix").alias("pos", "h")).repartition("h")
    repeated = tokens.groupBy("h").agg(F.count("*").alias("c")).where("c > 1").select("h")
    shared = stored(tokens.join(repeated, "h"), "shared-prefixes")
    release_shuffles(docs.sparkSession)

    # Similar sets differ in size by at most the threshold, so size classes of that ratio pair only with neighbours.
    size_class = F.floor(F.log("n") / float(np.log(100 / percent))).cast("int")
    classed = shared.withColumn("k", size_class)
    hubs = classed.groupBy("h", "k").agg(F.min(F.struct("doc_id", "n")).alias("hub"))
    hubs = hubs.select("h", F.explode(F.array(F.col("k"), F.col("k") + 1)).alias("k"), F.col("hub.doc_id").alias("hub"), F.col("hub.n").alias("hub_n"))
    sized = F.least("n", "hub_n") * 100 >= percent * F.greatest("n", "hub_n")
    met = classed.join(hubs, ["h", "k"]).where((F.col("doc_id") != F.col("hub")) & sized).groupBy("doc_id", "hub").agg(F.count("*").alias("c"))
    first = met.withColumn("rank", F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("c"), "hub"))).where(F.col("rank") <= HUBS)
    links = _verified(docs, sets, first.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")), percent)

    # What is left are pairs between different components: per shingle, those of the largest component with the others, and the others among themselves.
    labelled = stored(_with_components(shared, links), "labelled-prefixes")
    per = labelled.groupBy("h", "component_id").agg(F.count("*").alias("c"))
    main = per.groupBy("h").agg(F.max(F.struct("c", "component_id")).alias("m"), F.count("*").alias("parts")).where("parts > 1").select("h", F.col("m.component_id").alias("main"))
    mixed = stored(labelled.join(main, "h"), "mixed-prefixes")
    others = mixed.where("component_id != main")
    need = f"ceil({percent} * (x.n + y.n) / {100 + percent})"
    fits = F.expr(f"least(x.n, y.n) * 100 >= {percent} * greatest(x.n, y.n) and least(x.n - x.pos, y.n - y.pos) >= {need}")
    apart = F.expr("x.component_id != y.component_id and (y.component_id = y.main or x.doc_id < y.doc_id)")
    rest = others.alias("x").join(mixed.alias("y"), (F.col("x.h") == F.col("y.h")) & apart & fits)
    more = _verified(docs, sets, rest.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")), percent)
    return links.union(more)


def near_duplicate_components(docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest doc_id reachable by links of at least ``percent`` similarity).

    ``docs`` needs doc_id and text; other columns are ignored. A document
    without words has no shingles and stands alone. Rows that repeat a doc_id
    appear once each with one component; rows without doc_id are left out, as
    nothing could name them.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sets = stored(shingle_prefixes(docs, percent), "shingle-prefixes")
    same = ["n", "digest", "digest2"]
    # Copies of one text are dealt over COPY_PARTS keys, which then agree on the first of all.
    dealt = sets.select("doc_id", *same, F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).alias("part"))
    firsts = dealt.where("n > 0").groupBy(*same, "part").agg(F.min("doc_id").alias("first"))
    firsts = firsts.withColumn("first", F.min("first").over(Window.partitionBy(*same)))
    copies = stored(dealt.join(firsts, [*same, "part"], "left").select("doc_id", "n", F.coalesce("first", "doc_id").alias("first")), "copies")
    originals = copies.where("doc_id = first").select("doc_id").distinct()
    found = connected_components(similarity_links(docs, sets.join(originals, "doc_id", "left_semi"), percent))
    return copies.join(found.withColumnRenamed("doc_id", "first"), "first", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "first").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document of the corpus."""
    return near_duplicate_components(read_corpus(spark, folder, "documents"))
