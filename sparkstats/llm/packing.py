"""Packing documents into training sequences by non-negative least squares.

Full windows are cut off long documents. What remains are pieces shorter than a
window; their lengths form a histogram. Shallow combinations of lengths that
fill a window exactly (a piece with its complement, or one length twice with a
third piece) are the columns of a least-squares problem: how often to use each
so that the histogram is used up. The solution is rounded down to whole repeats,
and the pieces left over are packed greedily, cut where a window ends.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from sparkstats.llm.encoding import encoder, tokenizer_file
from sparkstats.llm.tables import read_corpus, stored_by_few

WINDOW = 2048
#: Documents are packed in blocks of about this many tokens, so a task's memory does not depend on its input.
BLOCK_TOKENS = 1 << 24

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def combinations(window: int) -> np.ndarray:
    """Rows of three lengths that sum to ``window`` (0: no third piece), two of them equal or one missing."""
    half = np.arange(1, window // 2 + 1)
    pairs = np.stack([half, window - half, np.zeros_like(half)], 1)
    twice = np.arange(1, (window - 1) // 2 + 1)
    triples = np.stack([twice, twice, window - 2 * twice], 1)
    return np.concatenate([pairs, triples])


def repeats(histogram: np.ndarray, combos: np.ndarray, rounds: int = 400) -> np.ndarray:
    """How often to use each combination: the non-negative least-squares fit to the histogram, rounded down to what is there.

    Solved by accelerated projected gradient steps; the matrix is never built,
    as each column has at most three entries.
    """
    target = histogram.astype(float)
    target[0] = 0.0

    def used(x: np.ndarray) -> np.ndarray:
        out = np.bincount(combos.ravel(), np.repeat(x, 3), len(target))
        out[0] = 0.0
        return out

    x = y = np.zeros(len(combos))
    step, t = 1 / 16, 1.0
    for _ in range(rounds):
        rest = used(y) - target
        after = np.maximum(0.0, y - step * rest[combos].sum(1))
        t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        x, y = after, after + (before - 1) / t * (after - x)
    whole = np.floor(x + 1e-6).astype(np.int64)
    left = histogram.astype(np.int64).copy()
    for i in np.flatnonzero(whole):  # rounding may still ask for more than there is
        lengths, times = np.unique(combos[i][combos[i] > 0], return_counts=True)
        whole[i] = min(whole[i], (left[lengths] // times).min())
        left[lengths] -= times * whole[i]
    return whole


def pack(lengths: np.ndarray, window: int = WINDOW) -> pd.DataFrame:
    """Pieces (document, start, length, sequence, offset) of documents with ``lengths`` tokens.

    Each token lies in one piece, pieces fill their sequence without gaps, and
    only the last sequence may be shorter than ``window``.
    """
    lengths = np.asarray(lengths, np.int64)
    full, rest = lengths // window, lengths % window
    n_full = int(full.sum())
    doc = np.repeat(np.arange(len(lengths)), full)
    nth = np.arange(n_full) - np.repeat(np.cumsum(full) - full, full)
    parts = [pd.DataFrame({"document": doc, "start": nth * window, "length": window, "sequence": np.arange(n_full), "offset": 0})]
    combos = combinations(window)
    times = repeats(np.bincount(rest, minlength=window + 1), combos)
    order = np.argsort(rest, kind="stable")
    order = order[rest[order] > 0]
    by_length = np.split(order, np.searchsorted(rest[order], np.arange(1, window + 1)))  # by_length[l]: documents with l tokens left
    taken = np.zeros(window + 2, np.int64)
    sequence = n_full
    for i in np.flatnonzero(times):
        offset, own = 0, np.arange(sequence, sequence + times[i])
        for length in combos[i][combos[i] > 0]:
            docs = by_length[length][taken[length] : taken[length] + times[i]]
            taken[length] += times[i]
            parts.append(pd.DataFrame({"document": docs, "start": full[docs] * window, "length": length, "sequence": own, "offset": offset}))
            offset += int(length)
        sequence += int(times[i])
    left = np.concatenate([docs[taken[k] :] for k, docs in enumerate(by_length)]) if len(order) else order
    left = left[np.argsort(-rest[left], kind="stable")]
    ends = np.cumsum(rest[left])
    cuts = np.union1d(np.concatenate(([0], ends)), np.arange(0, ends[-1] if len(ends) else 0, window))
    begin, end = cuts[:-1], cuts[1:]
    which = np.searchsorted(ends, begin, side="right")
    docs = left[which]
    parts.append(pd.DataFrame({"document": docs, "start": full[docs] * window + begin - (ends - rest[left])[which], "length": end - begin, "sequence": sequence + begin // window, "offset": begin % window}))
    return pd.concat([p for p in parts if len(p)] or parts[:1], ignore_index=True).astype("int64")


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The pieces into which ``docs`` (doc_id, text) are cut, and the sequence and offset of each.

    ``tokenizer`` is the path of a tokenizer file on every machine. Each
    document's ids end with ``end_id``, so a null or empty text is one token.
    Each block of documents leaves at most one sequence that is not full.
    Repeated rows are packed as often as they occur; other columns are ignored.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        first = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 40
        ids: list[np.ndarray] = []
        doc_ids: list = []
        held = 0

        def packed() -> pd.DataFrame:
            nonlocal first
            out = pack(np.array([len(x) + 1 for x in ids]), window)
            crcs = []
            for d, start, length in zip(out["document"], out["start"], out["length"]):
                part = ids[d][start : start + length].astype("<u4")
                if len(part) < length:
                    part = np.append(part, np.uint32(end_id))
                crcs.append(zlib.crc32(part.astype("<u4").tobytes()))
            out["ids_crc32"], out["doc_tokens"] = crcs, np.array([len(x) + 1 for x in ids])[out["document"]]
            out["doc_id"], out["sequence_id"] = pd.array(doc_ids, dtype="Int64")[out["document"]], out["sequence"] + first
            first += int(out["sequence"].max()) + 1
            return out[[c.split()[0] for c in SCHEMA.split(", ")]]

        for batch in batches:
            for doc_id, own in zip(batch["doc_id"], encode(batch["text"])):
                ids.append(own)
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                held += len(own) + 1
                if held >= block_tokens:
                    yield packed()
                    ids, doc_ids, held = [], [], 0
        if ids:
            yield packed()

    return stored_by_few(docs.select("doc_id", "text").mapInPandas(pieces, SCHEMA), "pieces")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus packed into sequences of 2048 word-BPE tokens."""
    return packed_documents(read_corpus(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
