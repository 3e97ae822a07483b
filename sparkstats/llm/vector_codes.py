"""Product-quantised vector codes, with the nearest codebook entries remembered per grid cell.

Vectors are cut into parts, and each part is replaced by the index of the nearest
entry in its codebook. Parts fall into the cells of a coarse grid. For a cell,
the least and greatest distance from its box to each entry tell which entries
can be nearest to any part inside. Those are remembered, and only they are
compared with the cell's parts, so the answer is always exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.llm.tables import collected, read_corpus, stored

SCALE = 4096
#: Scaled components saturate here (16,384 before scaling), so that sums of squares fit 64 bits.
LARGEST = 1 << 26
CELL_BITS = 9
#: Cells beyond this many steps from the origin are one, open-ended cell.
_OUTER = 127
MAX_CELLS = 20_000


class NearestEntries:
    """Finds the nearest entry of one codebook (rows of integers) for many parts; ties go to the lower index."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.cells: dict[bytes, np.ndarray] = {}

    def _candidates(self, cells: np.ndarray) -> np.ndarray:
        """Per cell, which entries no other entry beats everywhere in its box."""
        low = np.where(cells == -_OUTER - 1, -LARGEST, cells.astype(np.int64) << CELL_BITS)[:, None]
        high = np.where(cells == _OUTER, LARGEST, (cells.astype(np.int64) + 1 << CELL_BITS) - 1)[:, None]
        below, above = low - self.entries, self.entries - high
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
        most = (np.maximum(abs(below), abs(above)) ** 2).sum(2)
        return least <= most.min(1, keepdims=True)

    def __call__(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of, and squared distance to, the nearest entry of each row of ``parts``."""
        cells = np.ascontiguousarray(np.clip(parts >> CELL_BITS, -_OUTER - 1, _OUTER).astype(np.int8))
        keys, first, which = np.unique(cells.view(f"V{cells.shape[1]}").ravel(), return_index=True, return_inverse=True)
        keys = [k.tobytes() for k in keys]
        new = [i for i, k in enumerate(keys) if k not in self.cells]
        if len(self.cells) + len(new) > MAX_CELLS:
            self.cells, new = {}, range(len(keys))
        for at in range(0, len(new), 4096):
            some = new[at : at + 4096]
            self.cells.update(zip((keys[i] for i in some), self._candidates(cells[first[some]])))
        near = np.array([self.cells[k] for k in keys])[which]
        row, entry = np.nonzero(near)
        distance = np.full(near.shape, np.iinfo(np.int64).max)
        distance[row, entry] = ((parts[row] - self.entries[entry]) ** 2).sum(1)
        best = distance.argmin(1)
        return best, distance[np.arange(len(parts)), best]


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` holds numbers only: no null, NaN or infinite component, and at least one."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)


def _scaled(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as integers, one row each: floor(4096 * x)."""
    values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(batch.num_rows, -1)


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray | None:
    """The codebooks (part, entry, component) made of the vectors with the smallest ``vec_id``; None without vectors.

    Of several vectors with one id the smallest counts; rows without id start no codebook.
    """

    def smallest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[int, list[float]] = {}
        for batch in batches:
            for vec_id, vector in zip(batch["vec_id"], batch["embedding"]):
                vector = list(vector)
                if vec_id in kept or len(kept) < entries or vec_id < max(kept):
                    kept[vec_id] = min(vector, kept.get(vec_id, vector))
                    if len(kept) > entries:
                        del kept[max(kept)]
        yield pd.DataFrame({"vec_id": list(kept), "embedding": list(kept.values())})

    named = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    per_task = named.mapInPandas(smallest, "vec_id long, embedding array<double>")
    chosen = per_task.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).orderBy("vec_id").limit(entries)
    rows = chosen.toArrow().combine_chunks().to_batches()
    if not rows:
        return None
    start = _scaled(rows[0])
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components can't be cut into {parts} equal parts")
    return start.reshape(len(start), parts, -1).swapaxes(0, 1)


def train_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray | None:
    """Integer codebooks (part, entry, component) after ``rounds`` of assigning parts and averaging them, over all of ``vectors``.

    Averages are rounded down; entries that no part is nearest to stay. Each task
    sends one row of sums per entry.
    """
    books = first_codebooks(vectors, parts, entries)
    if books is None:
        return None
    width = books.shape[2]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntries(b) for b in books]
        total = np.zeros((*books.shape[:2], width + 1), np.int64)
        for batch in batches:
            whole = _scaled(batch).reshape(-1, parts, width)
            for p in range(parts):
                part = whole[:, p]
                best, _ = nearest[p](part)
                for e in np.unique(best):
                    total[p, e] += [(best == e).sum(), *part[best == e].sum(0)]
        used = np.argwhere(total[:, :, 0] > 0)
        for p, e in used:
            yield pa.RecordBatch.from_pydict({"p": pa.array([p], pa.int32()), "e": pa.array([e], pa.int32()), **{f"s{i}": [int(x)] for i, x in enumerate(total[p, e])}})

    names = [f"s{i}" for i in range(width + 1)]
    for _ in range(rounds):
        found = vectors.select("embedding").mapInArrow(sums, "p int, e int, " + ", ".join(f"{s} long" for s in names))
        rows = collected(found.groupBy("p", "e").agg(*(F.sum(s).alias(s) for s in names))).to_numpy()
        books = books.copy()
        books[rows[:, 0], rows[:, 1]] = rows[:, 3:] // rows[:, 2:3]
    return books


def codebooks_digest(books: np.ndarray | None) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, [] if books is None else books.ravel().tolist())).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): vec_id, label, code and error.

    The code has two hexadecimal digits per part, the index of the nearest entry;
    the error is the squared distance to the entries, summed over the parts.
    """
    parts, _, width = books.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntries(b) for b in books]
        for batch in batches:
            whole = _scaled(batch).reshape(-1, parts, width)
            found = [nearest[p](whole[:, p]) for p in range(parts)]
            indexes = np.stack([best for best, _ in found], 1).astype(np.uint8)
            codes = [row.tobytes().hex() for row in indexes]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(sum(d for _, d in found), pa.int64())], ["vec_id", "label", "code", "error"])

    columns = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding")
    return columns.mapInArrow(encode, "vec_id long, label string, code string, error long")


def compressed_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """Codes of all ``vectors`` (vec_id, embedding, label) under codebooks fitted to them.

    Returns vec_id, code, error, label_error (the error summed over rows with the
    same label; null is one label) and codebooks_sha256. Rows whose vector is
    null, empty, holds null or non-finite components, or differs in length from
    that with the smallest vec_id are left out. Repeated rows count as often as
    they occur; other columns are ignored.
    """
    kept = whole_vectors(vectors)
    size = kept.agg(F.min_by(F.size("embedding"), "vec_id")).first()[0]
    kept = kept.where(F.size("embedding") == F.lit(size))
    books = train_codebooks(kept, parts, entries, rounds)
    if books is None:
        books = np.zeros((parts, 0, 1), np.int64)
    digest = codebooks_digest(books)
    codes = stored(encode_vectors(kept, books), "vector-codes")
    totals = codes.groupBy(F.col("label").alias("l")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(totals, F.col("label").eqNullSafe(F.col("l")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of the corpus as eight 16-entry codes."""
    return compressed_vectors(read_corpus(spark, folder, "embeddings"))
