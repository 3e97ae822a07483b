"""Document fingerprints from content-defined chunks.

A gear hash rolls over a text's bytes and cuts wherever its upper bits vanish,
so boundaries move with the content: text inserted or removed early on leaves
later chunks as they were. Cuts are normalised: before the usual chunk size more
bits must vanish, after it fewer. A fingerprint is the set of chunk digests with
their lengths; what two texts share is measured in bytes of common chunks.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.llm.tables import read_corpus

MIN_CHUNK, USUAL_CHUNK, MAX_CHUNK = 16, 64, 512
STRICT_BITS, LOOSE_BITS = 7, 4

#: One pseudo-random 32-bit number per byte value.
GEAR = np.frombuffer(b"".join(hashlib.sha256(bytes([i])).digest()[:4] for i in range(256)), "<u4")
_ENTRY = np.dtype([("digest", "<u4"), ("length", "<u2")])


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: the sum of GEAR over the last 32 bytes, each shifted once per byte since."""
    h = GEAR[data]
    for k in (1, 2, 4, 8, 16):
        h[k:] += h[:-k] << np.uint32(k)
    return h


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    h = gear_hashes(np.frombuffer(data, np.uint8))
    loose = np.flatnonzero(h >> np.uint32(32 - LOOSE_BITS) == 0)
    strict = (loose[h[loose] >> np.uint32(32 - STRICT_BITS) == 0] + 1).tolist()
    loose = (loose + 1).tolist()
    ends, at, size = [], 0, len(data)
    while size - at > MIN_CHUNK:
        i = bisect_left(strict, at + MIN_CHUNK)
        end = strict[i] if i < len(strict) else size
        if end >= at + USUAL_CHUNK:
            i = bisect_left(loose, at + USUAL_CHUNK)
            end = min(loose[i] if i < len(loose) else size, at + MAX_CHUNK)
        ends.append(at := min(end, size))
    if at < size:
        ends.append(size)
    return ends


def chunk_set(text: str) -> np.ndarray:
    """The distinct (digest, length) of a text's chunks, in order of digest."""
    data = text.encode("utf-8", "surrogatepass")
    at, entries = 0, []
    for end in chunk_ends(data):
        entries.append((zlib.crc32(data[at:end]), end - at))
        at = end
    return np.unique(np.array(entries, _ENTRY))


def likeness(x: np.ndarray, y: np.ndarray) -> float:
    """Containment: the bytes of common chunks over those of the smaller set. Two empty sets are alike, an empty and another one not."""
    small = min(int(x["length"].sum()), int(y["length"].sum()))
    if not small:
        return float(len(x) == len(y))
    return float(np.intersect1d(x, y, assume_unique=True)["length"].sum()) / small


def fingerprint(chunks: np.ndarray) -> str:
    """A chunk set as text: base64 of its entries, six bytes each."""
    return base64.b64encode(chunks.tobytes()).decode()


def chunks_of(text: str) -> np.ndarray:
    """The chunk set written in a fingerprint."""
    return np.frombuffer(base64.b64decode(text), _ENTRY)


def with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """``docs`` (doc_id, text) dealt out in ``ranges`` ranges of ids, each sorted by falling doc_id and ended by the next range's first row.

    The row that only closes a range has ``closing`` true; the last range is
    closed by the very first document. One shuffle, no task sees more than its range.
    """
    cuts = sorted(set(docs.where("doc_id is not null").approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    place = F.size(F.filter(F.lit([float(c) for c in cuts]) if cuts else F.array().cast("array<double>"), lambda c: c < F.col("doc_id"))).cast("int")
    firsts = sorted((r["range"], r["first"]) for r in docs.groupBy(place.alias("range")).agg(F.max("doc_id").alias("first")).collect() if r["first"] is not None)
    closes = [(first, firsts[(i + 1) % len(firsts)][0]) for i, (_, first) in enumerate(firsts)]  # one row per range
    closing = docs.sparkSession.createDataFrame(closes, "doc_id long, closes int")
    own = docs.where("doc_id is not null").withColumn("range", place).join(F.broadcast(closing), "doc_id", "left")
    both = F.array_compact(F.array(F.struct("range", F.lit(False).alias("closing")), F.when(F.col("closes").isNotNull(), F.struct(F.col("closes").alias("range"), F.lit(True).alias("closing")))))
    return own.select("doc_id", "text", F.explode(both).alias("r")).select("doc_id", "text", "r.*").repartition(ranges, "range").sortWithinPartitions("range", "closing", F.desc("doc_id"))


RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def edit_fingerprints(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprints of each document and of its edited text, and how alike they and the next document are.

    The edited text has its last half replaced by the beginning of the next
    document (by falling doc_id; the first follows the last). ``docs`` needs
    doc_id and text; a null text is empty, a row without doc_id has no place in
    the order and is left out, other columns are ignored.
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, place, closing in zip(batch["doc_id"], batch["text"], batch["range"], batch["closing"]):
                text = text or ""
                chunks = chunk_set(text)
                if last and last[0] == place:
                    _, own_id, own, own_chunks = last
                    half = len(own) // 2
                    edited = own[: len(own) - half] + text[:half]
                    other = chunk_set(edited)
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    rows.append((own_id, len(own), digest, fingerprint(own_chunks), fingerprint(other), likeness(own_chunks, other), likeness(own_chunks, chunks)))
                last = None if closing else (place, doc_id, text, chunks)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])

    return with_next(docs.select("doc_id", "text"), ranges).mapInPandas(compare, RESULT)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document of the corpus and of its edited text."""
    return edit_fingerprints(read_corpus(spark, folder, "documents"))
