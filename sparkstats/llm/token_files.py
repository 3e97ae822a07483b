"""Token ids in directly addressable codes: any token can be read without decoding what lies before it.

An id is split into chunks of a few bits. Level 0 holds the lowest chunk of
every id, level 1 the next chunk of those ids that have one, and so on. A bitmap
per level marks which entries continue; a directory with the number of marks
before each block turns an entry's place in one level into its place in the next.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkstats.llm.encoding import encoder, tokenizer_file
from sparkstats.llm.tables import read_corpus, stored_by_few

CHUNK_BITS = 8
BLOCK = 512
#: Tokens per segment (one row of the token table), about.
SEGMENT_TOKENS = 1 << 20


def write_codes(ids: np.ndarray) -> bytes:
    """Ids (below 2 ** 32) as levels of 8-bit chunks, each with its length, bitmap and rank directory."""
    out, rest = [], np.asarray(ids, np.uint32)
    while len(rest):
        more = rest >= 1 << CHUNK_BITS
        marks = np.packbits(more, bitorder="little")
        ranks = np.concatenate(([0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.uint32))))[:-1].astype("<u4")
        out += [struct.pack("<I", len(rest)), ranks.tobytes(), marks.tobytes(), (rest & 0xFF).astype(np.uint8).tobytes()]
        rest = rest[more] >> CHUNK_BITS
    return b"".join(out)


class Codes:
    """Reads ids written by write_codes(): one by place, or a range."""

    def __init__(self, data: bytes):
        self.levels, at = [], 0
        while at < len(data):
            (n,) = struct.unpack_from("<I", data, at)
            blocks, size = -(-n // BLOCK), -(-n // 8)
            ranks = np.frombuffer(data, "<u4", blocks, at + 4)
            marks = np.frombuffer(data, np.uint8, size, at + 4 + 4 * blocks)
            chunks = np.frombuffer(data, np.uint8, n, at + 4 + 4 * blocks + size)
            self.levels.append((ranks, marks, chunks))
            at += 4 + 4 * blocks + size + n

    def __len__(self) -> int:
        return len(self.levels[0][2]) if self.levels else 0

    def _rank(self, level: int, place: int) -> int:
        """Marks before ``place``: the directory's entry plus those since the block's start."""
        ranks, marks, chunks = self.levels[level]
        if place >= len(chunks):
            return len(self.levels[level + 1][2]) if level + 1 < len(self.levels) else 0
        block = place // BLOCK
        since = np.unpackbits(marks[block * BLOCK // 8 : place // 8 + 1], bitorder="little")[: place - block * BLOCK]
        return int(ranks[block]) + int(since.sum())

    def __getitem__(self, place: int) -> int:
        return int(self.range(place, place + 1)[0])

    def range(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``."""
        out, which = np.zeros(end - start, np.uint32), np.arange(end - start)
        for level, (_, marks, chunks) in enumerate(self.levels):
            if end <= start:
                break
            out[which] |= chunks[start:end].astype(np.uint32) << np.uint32(CHUNK_BITS * level)
            more = np.unpackbits(marks[start // 8 : (end + 7) // 8], bitorder="little")[start % 8 :][: end - start].astype(bool)
            which = which[more]
            start = self._rank(level, start)
            end = start + len(which)
        return out


SEGMENTS = "part int, segment int, start long, doc_ids array<long>, n_tokens array<int>, codes binary"


def write_token_table(docs: DataFrame, tokenizer: str, end_id: int, segment_tokens: int = SEGMENT_TOKENS) -> DataFrame:
    """Writes the ids of ``docs`` (doc_id, text) in ascending doc_id order and returns the table as read back.

    Each row is a segment of whole documents: their ids and token counts, the
    codes, and ``start``, the tokens before it in its ``part``; parts follow
    each other in doc_id order. A null text is empty; every document ends with
    ``end_id``; rows without doc_id come first; other columns are ignored.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        doc_ids, ids, held, start, segment, part = [], [], 0, 0, 0, 0

        def row() -> pa.RecordBatch:
            sizes = pa.array([[len(x) for x in ids]], pa.list_(pa.int32()))
            values = [pa.array([part], pa.int32()), pa.array([segment], pa.int32()), pa.array([start]), pa.array([doc_ids], pa.list_(pa.int64())), sizes, pa.array([write_codes(np.concatenate(ids))])]
            return pa.RecordBatch.from_arrays(values, [c.split()[0] for c in SEGMENTS.split(", ")])

        for batch in batches:
            if batch.num_rows:
                part = batch.column("part")[0].as_py()
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), encode(text.as_py() for text in batch.column("text"))):
                doc_ids.append(doc_id)
                ids.append(np.append(own, own.dtype.type(end_id)))
                held += len(own) + 1
                if held >= segment_tokens:
                    yield row()
                    start, segment = start + held, segment + 1
                    doc_ids, ids, held = [], [], 0
        if ids:
            yield row()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored_by_few(ordered.withColumn("part", F.spark_partition_id()).mapInArrow(segments, SEGMENTS), "tokens")


def read_documents(tokens: DataFrame) -> DataFrame:
    """Per document of a token table: doc_id, start (tokens before it in the whole table), n_tokens, and the CRC-32 of its ids."""
    # One row per part: a running total over them gives each part's place in the table.
    parts = tokens.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = tokens.join(F.broadcast(parts.select("part", before.alias("before"))), "part")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                codes, n = Codes(row.codes), np.asarray(row.n_tokens, np.int64)
                ends = np.cumsum(n)
                ids = memoryview(codes.range(0, len(codes)).astype("<u4").tobytes())
                crcs = [zlib.crc32(ids[4 * (e - k) : 4 * e]) for e, k in zip(ends.tolist(), n.tolist())]
                yield pd.DataFrame({"doc_id": pd.array(list(row.doc_ids), dtype="Int64"), "start": row.before + row.start + ends - n, "n_tokens": n, "ids_crc32": crcs})

    read_back = placed.select("start", "doc_ids", "n_tokens", "codes", "before").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return stored_by_few(read_back, "token-documents", rows=8)  # a row holds a million tokens


def token_table_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus as byte-BPE ids, written in directly addressable codes and read back document by document."""
    docs = read_corpus(spark, folder, "documents")
    return read_documents(write_token_table(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0))
