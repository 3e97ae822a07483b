"""Packing whole documents into as few sequences as possible by best fit, in synchronous steps.

Documents are sorted by range of length over the cluster. A step takes all
documents of one length, the longest first, and sweeps over the gaps that
sequences still have: each document goes to the smallest gap that holds it. Where
many want the same gap, their rank in the sorted order decides who gets which;
then the gaps are updated and the next step follows.

Documents of one length in one sorted part are interchangeable, and so are
sequences filled alike. A step therefore moves runs of them, whose number
depends on the window and the number of parts, not on the number of documents.
Each document finds its place from its rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.llm.encoding import encoder, tokenizer_file
from sparkstats.llm.tables import collected, read_corpus, stored

WINDOW = 1024

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """The pieces of ``docs`` (doc_id, text) in tokens: one for a document that fits the window, else full ones after a first that may be shorter.

    ``tokenizer`` is the path of a tokenizer file on every machine. Each
    document's ids end with ``end_id``, so a null or empty text is one token.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            sizes, crcs = [], []
            for own in encode(batch["text"]):
                data = memoryview(own.astype("<u4").tobytes() + end)
                size = len(own) + 1
                first = (size - 1) % window + 1
                sizes.append(size)
                crcs += [zlib.crc32(data[4 * max(0, at - window) : 4 * at]) for at in range(first, size + 1, window)]
            size = np.array(sizes, np.int64)
            first, n = (size - 1) % window + 1, (size - 1) // window + 1
            piece = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            first = np.repeat(first, n)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64").repeat(n).array,
                    "piece": piece.astype(np.int32),
                    "start": np.where(piece > 0, first + (piece - 1) * window, 0),
                    "length": np.where(piece > 0, window, first),
                    "ids_crc32": np.array(crcs, np.int64),
                }
            )

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def best_fit(runs: pd.DataFrame, window: int = WINDOW) -> pd.DataFrame:
    """Places runs of pieces (first, length, n): n pieces of one length, numbered from ``first``.

    Returns runs (first, length, each, sequence, offset): from piece ``first`` on,
    every ``each`` pieces share a sequence, the first of them ``sequence``, and
    start there at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first, n)
    sizes: list[int] = []  # the keys of gaps, ascending
    placed, opened = [], 0

    def leave(room: int, sequence: int, n: int) -> None:
        if room and n:
            if room not in gaps:
                gaps[room] = []
                insort(sizes, room)
            gaps[room].append((sequence, n))

    for first, length, n in runs.sort_values(["length", "first"], ascending=[False, True])[["first", "length", "n"]].itertuples(index=False):
        while n:
            successor = bisect_left(sizes, length)
            if successor < len(sizes):
                room = sizes[successor]
                sequence, free = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room], sizes[successor]
            else:
                room, sequence = window, opened
                free = -(-n // (window // length))
                opened += free
            each = min(room // length, n)
            filled = min(free, n // each)
            placed.append((first, length, each, sequence, window - room))
            leave(room - each * length, sequence, filled)
            leave(room, sequence + filled, free - filled)
            first, n = first + filled * each, n - filled * each
    return pd.DataFrame(placed, columns=["first", "length", "each", "sequence", "offset"], dtype="int64")


def packed_whole(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text) packed into sequences of at most ``window`` tokens; only documents longer than that are cut.

    Returns the pieces of cut_documents() with ``sequence_id`` and ``offset``,
    their place in it; sequences have no gaps before their end. Repeated rows are
    packed as often as they occur, rows without doc_id keep a null one, and
    other columns are ignored.
    """
    pieces = stored(cut_documents(docs, tokenizer, end_id, window), "pieces")
    by_length = pieces.where(F.col("length") < window).repartitionByRange("length", "doc_id").sortWithinPartitions("length", "doc_id")
    ranked = stored(by_length.withColumn("rank", F.monotonically_increasing_id()), "ranked-pieces")
    part = F.shiftright("rank", 33)  # ranks are consecutive within a sorted part
    runs = collected(ranked.groupBy(part.alias("part"), "length").agg(F.min("rank").alias("first"), F.count("*").alias("n")))
    first, _, each, sequence, offset = best_fit(runs, window).sort_values("first").to_numpy().T

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            run = np.searchsorted(first, batch["rank"], side="right") - 1
            nth, which = np.divmod(batch.pop("rank") - first[run], each[run])
            yield batch.assign(doc_id=batch["doc_id"].astype("Int64"), sequence_id=sequence[run] + nth, offset=offset[run] + which * batch["length"])

    alone = {"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}
    return ranked.mapInPandas(place, f"{PIECES}, sequence_id long, offset long").unionByName(pieces.where(F.col("length") == window).withColumns(alone))


def pack_corpus_whole(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus, whole where it fits, in sequences of at most 1024 byte-BPE tokens."""
    return packed_whole(read_corpus(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)
