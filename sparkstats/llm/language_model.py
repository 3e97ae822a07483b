"""Scoring texts with a Katz backoff word model.

Counts of words, word pairs and, if asked for, longer runs come from all training
documents. Small counts are discounted by Good-Turing estimates; what a context
loses goes to the words never seen after it, in proportion to their probability
after the next shorter context, so the probabilities after every context sum to one.

Documents are gathered in chunks of half a million tokens. Each chunk sends every
distinct run of words once, as sorted hashes, to the partition of the count table
that the hash belongs to, and gets back the corpus-wide counts in the same order.
So no key is hot, however common a word is, and no part of the model has to fit
into one machine. A chunk sends at most 256 messages a run length: where the count
table has more partitions, the messages of many chunks are merged on the way, so
the rows exchanged grow in proportion to the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.llm.tables import crc32_of_id, read_corpus, release_shuffles, stored

FOLDS, HELD_OUT = 5, 1
#: Counts up to this one get a Good-Turing discount; larger ones lose half a count.
LARGEST_DISCOUNTED = 5
#: A chunk is closed at the first document end after so many tokens.
CHUNK_TOKENS = 1 << 19
#: The count table has a partition for about so many tokens of the corpus.
PART_TOKENS = 1 << 20
#: A message is split into at most 2 ** FAN_BITS at a time, and about as many are merged before the next split.
FAN_BITS = 8

#: The token that ends every text, and stands before its first word, comes first in every chunk's vocabulary.
_END = 0
_PRIME = np.uint64(0x9E3779B97F4A7C15)

_CHUNK = "chunk long, doc_ids array<long>, training array<boolean>, sizes array<int>, words binary, tokens binary"
_SENT = "length int, part int, chunk long, gaps binary, counts binary"
_COUNTED = "length int, part int, chunk long, counts binary, first binary, tally array<long>"
_SCORED = "kind string, doc_id long, context long, n long, n_known long, x double, y double"


def _packed(values: np.ndarray) -> bytes:
    """Numbers with all first bytes together, then all second ones, and so on, compressed: small numbers then take little space."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def _unpacked(data: bytes, dtype: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as numbers into a vocabulary of their chunk; each ends with the end token."""
    number = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
    ids, training, parts, held = [], [], [], 0

    def vocabulary() -> defaultdict:
        words = defaultdict()
        words.default_factory = words.__len__
        words[None]  # the end token
        return words

    def closed() -> pa.RecordBatch:
        hashes = pd.util.hash_array(np.array([b"", *list(words)[1:]], dtype=object), categorize=False)
        hashes[_END] = 0
        sizes = [len(p) for p in parts]
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), pa.array([ids], pa.list_(pa.int64())), pa.array([training], pa.list_(pa.bool_())), pa.array([sizes], pa.list_(pa.int32())), pa.array([hashes.tobytes()], pa.binary()), pa.array([_packed(np.concatenate(parts))], pa.binary())],
            ["chunk", "doc_ids", "training", "sizes", "words", "tokens"],
        )

    words = vocabulary()
    for batch in batches:
        for doc_id, text, learn in zip(batch["doc_id"], batch["text"], batch["training"]):
            found = (text.as_py() or "").encode().lower().split()
            found.append(None)
            parts.append(np.fromiter(map(words.__getitem__, found), np.uint32, len(found)))
            ids.append(doc_id.as_py())
            training.append(bool(learn.as_py()))
            held += len(found)
            if held >= CHUNK_TOKENS:
                yield closed()
                number += 1
                ids, training, parts, held, words = [], [], [], 0, vocabulary()
    if parts:
        yield closed()


class _Chunk:
    """One chunk's tokens: ``last[d]`` holds the token d places before each (before a text's first word, the end token)."""

    def __init__(self, row: dict, order: int):
        self.hashes = np.frombuffer(row["words"], np.uint64)
        self.sizes = np.array(row["sizes"], np.int64)
        tokens = _unpacked(row["tokens"], np.uint32)
        place = np.arange(len(tokens)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.last = [tokens, *(np.where(place >= d, np.roll(tokens, d), np.uint32(_END)) for d in range(1, order))]
        self.training = np.repeat(np.array(row["training"], bool), self.sizes)

    def _hashed(self, tokens: list[np.ndarray]) -> np.ndarray:
        key = self.hashes[tokens[0]]
        for earlier in tokens[1:]:
            key = (key ^ (self.hashes[earlier] * _PRIME + np.uint64(1))) * _PRIME
        return (key ^ (key >> np.uint64(31))) * _PRIME

    def keys(self, length: int) -> np.ndarray:
        """A hash per token, of the run of ``length`` tokens that ends there."""
        return self._hashed(self.last[:length])

    def contexts(self, length: int) -> np.ndarray:
        """A hash per token, of what stands before it in that run."""
        return self._hashed(self.last[1:length])


def _messages(length: int, source: int, keys: np.ndarray, counts: np.ndarray, bits: int, part: int = 0, done: int = 0) -> pa.RecordBatch:
    """Sorted keys that share their first ``done`` bits (``part``), split by the next ``bits``."""
    parts = (np.arange(1 << bits) + (part << bits)).astype(np.uint64)
    starts = np.searchsorted(keys, parts << np.uint64(64 - done - bits)) if done + bits else np.zeros(1, int)
    ends = np.append(starts[1:], len(keys))
    return pa.RecordBatch.from_pylist(
        [
            {"length": length, "part": int(parts[i]), "chunk": source, "gaps": _packed(np.diff(keys[starts[i] : ends[i]], prepend=np.uint64(0))), "counts": _packed(counts[starts[i] : ends[i]])}
            for i in np.flatnonzero(ends > starts)
        ],
        pa.schema([("length", pa.int32()), ("part", pa.int32()), ("chunk", pa.int64()), ("gaps", pa.binary()), ("counts", pa.binary())]),
    )


def _sent(order: int, bits: int):
    """Every chunk's distinct runs of words with their training counts, split by the first bits of their hashes."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            chunk = _Chunk(row, order)
            for length in range(1, order + 1):
                keys, place = np.unique(chunk.keys(length), return_inverse=True)
                counts = np.bincount(place, weights=chunk.training, minlength=len(keys)).astype(np.int64)
                yield _messages(length, row["chunk"], keys, counts, bits)

    return send


class _Merged:
    """The keys of several messages, each once, with their summed counts; ``place`` leads from every entry to its key."""

    def __init__(self, rows: list[dict]):
        self.rows, keys = rows, [np.cumsum(_unpacked(r["gaps"], np.uint64), dtype=np.uint64) for r in rows]
        self.sizes = [len(k) for k in keys]
        self.counts = np.concatenate([_unpacked(r["counts"], np.int64) for r in rows])
        self.keys, self.place = np.unique(np.concatenate(keys), return_inverse=True)
        self.total = np.zeros(len(self.keys), np.int64)
        np.add.at(self.total, self.place, self.counts)

    def answers(self, total: np.ndarray, first: np.ndarray | None = None) -> pa.Table:
        """``total`` (by key) in the order of each message's keys.

        ``first`` marks the keys that a message is the first to have in training
        text, so that sums over the distinct keys can be made by chunk; given by
        key, it says which of them no message elsewhere is first to have.
        ``tally`` sums over those marked: keys, counts, and keys with a count of
        1, 2, and so on.
        """
        learned = np.flatnonzero(self.counts)[::-1]
        first_at = np.full(len(self.keys), -1)
        first_at[self.place[learned]] = learned  # of several, the last assignment stays: the first message
        if first is not None:
            first_at[~first] = -1
        marked = np.zeros(len(self.counts), bool)
        marked[first_at[first_at >= 0]] = True
        out, at = [], 0
        for row, size in zip(self.rows, self.sizes):
            answer, mine = total[self.place[at : at + size]], marked[at : at + size]
            new = answer[mine]
            tally = [len(new), int(new.sum()), *np.bincount(new[new <= LARGEST_DISCOUNTED + 1], minlength=LARGEST_DISCOUNTED + 2)[1:].tolist()]
            out.append({"length": row["length"], "part": row["part"], "chunk": row["chunk"], "counts": _packed(answer), "first": _packed(mine), "tally": tally})
            at += size
        return pa.Table.from_pylist(out, pa.schema([("length", pa.int32()), ("part", pa.int32()), ("chunk", pa.int64()), ("counts", pa.binary()), ("first", pa.binary()), ("tally", pa.list_(pa.int64()))]))


def _counted(sent: pa.Table) -> pa.Table:
    """One partition of the count table, answered to every sender."""
    merged = _Merged(sent.to_pylist())
    return merged.answers(merged.total)


def _corpus_counts(sent: DataFrame, senders: int, bits: int, done: int) -> DataFrame:
    """Answers messages split by ``done`` bits from a count table that is split by ``bits`` more.

    While bits are left, about 2 ** FAN_BITS messages of a part are merged into
    one, which is split further and answered in the same way; its answer is then
    handed on to the messages it was made of.
    """
    if not bits:
        return stored(sent.groupBy("length", "part").applyInArrow(_counted, _COUNTED), "gram-counts")
    step, bundles = min(bits, FAN_BITS), -(-senders >> FAN_BITS) or 1
    keys = ["length", "part", "bundle"]
    sent = stored(sent.withColumn("bundle", F.pmod(F.xxhash64("chunk"), F.lit(bundles))), "gram-messages")

    def merge(messages: pa.Table) -> pa.Table:
        rows = messages.to_pylist()
        merged = _Merged(rows)
        return pa.Table.from_batches([_messages(rows[0]["length"], rows[0]["bundle"], merged.keys, merged.total, step, rows[0]["part"], done)])

    def hand_on(messages: pa.Table, answers: pa.Table) -> pa.Table:
        found = sorted(answers.to_pylist(), key=lambda r: r["piece"])
        total, first = (np.concatenate([_unpacked(r[c], t) for r in found]) for c, t in (("counts", np.int64), ("first", bool)))
        return _Merged(messages.to_pylist()).answers(total, first)

    answers = _corpus_counts(sent.groupBy(*keys).applyInArrow(merge, _SENT), bundles, bits - step, done + step)
    answers = answers.select("length", F.shiftright("part", step).alias("part"), F.col("chunk").alias("bundle"), F.col("part").alias("piece"), "counts", "first")
    return stored(sent.groupBy(*keys).cogroup(answers.groupBy(*keys)).applyInArrow(hand_on, _COUNTED), "gram-counts")


def kept_shares(n: dict[int, int], largest: int = LARGEST_DISCOUNTED) -> dict[int, float]:
    """The share of its count that an event seen r times keeps, for r up to ``largest``: Katz's form of the Good-Turing estimate.

    ``n`` holds the number of events seen once, twice, and so on up to
    ``largest + 1`` times. Where they are too few or uneven for a sensible
    estimate, half a count is taken off.
    """
    rest = (largest + 1) * n.get(largest + 1, 0) / n[1] if n.get(1) else 1.0
    shares = {}
    for r in range(1, largest + 1):
        share = ((r + 1) * n.get(r + 1, 0) / (r * n[r]) - rest) / (1 - rest) if n.get(r) and rest < 1 else 0.0
        shares[r] = share if 0 < share < 1 else (r - 0.5) / r
    return shares


def discounted(counts: np.ndarray, shares: dict[int, float]) -> np.ndarray:
    """Counts less their discount; 0 stays 0."""
    small = np.array([0.0, *(r * shares[r] for r in sorted(shares))])
    return np.where(counts < len(small), small[np.minimum(counts, len(small) - 1)], counts - 0.5)


def _scored(tallies: dict[int, list[int]]):
    """Scores a chunk's documents as far as they need no backoff weight, and gives what those weights are made of."""
    order = len(tallies)
    n_words, n_tokens = tallies[1][:2]
    shares = {k: kept_shares(dict(enumerate(tallies[k][2:], 1))) for k in tallies}
    # All words outside the training text share what the known ones lose.
    few = np.array(tallies[1][2 : 2 + LARGEST_DISCOUNTED])
    lost = 0.5 * (n_words - few.sum()) + sum(r * (1 - shares[1][r]) * few[r - 1] for r in shares[1])
    unknown = lost / n_tokens if n_tokens else 1.0

    def score(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunks.to_pylist()[0]
        chunk = _Chunk(row, order)
        answers = sorted(answers.to_pylist(), key=lambda r: (r["length"], r["part"]))
        starts = np.cumsum(chunk.sizes) - chunk.sizes
        owner = np.repeat(np.arange(len(starts)), chunk.sizes)
        types = {"doc_id": pa.int64(), "context": pa.int64(), "n": pa.int64(), "n_known": pa.int64(), "x": pa.float64(), "y": pa.float64()}
        doc_ids, tables = pa.array(row["doc_ids"], pa.int64()), []

        def add(kind: str, **columns) -> None:
            n = len(columns["n"])
            arrays = [pa.array(columns[c], t) if c in columns else pa.nulls(n, t) for c, t in types.items()]
            tables.append(pa.Table.from_arrays([pa.array([kind] * n, pa.string()), *arrays], ["kind", *types]))

        def counted(length: int) -> tuple[np.ndarray, np.ndarray]:
            """Per token the corpus-wide count of the run that ends there; the places of runs that are this chunk's to sum over."""
            _, at, place = np.unique(chunk.keys(length), return_index=True, return_inverse=True)
            count, first = (np.concatenate([_unpacked(r[c], t) for r in answers if r["length"] == length]) for c, t in (("counts", np.int64), ("first", bool)))
            return count[place], at[first]

        count, _ = counted(1)
        texts = count[starts + chunk.sizes - 1][0]  # training texts: the count of the end token
        base = np.log10((count + 0.5) / (n_tokens + 0.5 * (n_words + 1)))
        known = np.add.reduceat((count > 0).astype(np.int64), starts)
        # A seen run has its own probability; any other takes that of the next shorter one, times the backoff weight of its context.
        shorter = chosen = np.where(count > 0, discounted(count, shares[1]) / max(n_tokens, 1), unknown)
        for length in range(2, order + 1):
            within = np.where(chunk.last[1] == _END, texts, np.roll(count, 1))  # how often the context occurs
            count, new = counted(length)
            kept, context = discounted(count, shares[length]), chunk.contexts(length).view(np.int64)
            found, at, place = np.unique(context[new], return_index=True, return_inverse=True)
            add("context", context=found, n=within[new][at], x=np.bincount(place, kept[new], len(found)), y=np.bincount(place, shorter[new], len(found)))
            missed = np.flatnonzero((count == 0) & (within > 0))
            found, place = np.unique(context[missed], return_inverse=True)
            steps, times = np.unique(owner[missed] * max(len(found), 1) + place, return_counts=True)
            add("backoff", doc_id=doc_ids.take(pa.array(steps // max(len(found), 1))), context=found[steps % max(len(found), 1)], n=times)
            shorter = kept / np.maximum(within, 1)
            chosen = np.where(count > 0, shorter, chosen)
        add("document", doc_id=doc_ids, n=chunk.sizes, n_known=known, x=np.add.reduceat(base, starts), y=np.add.reduceat(np.log10(chosen), starts))
        return pa.concat_tables(tables)

    return score


def text_scores(docs: DataFrame, training: Column, order: int = 2) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    ``docs`` needs doc_id and text; ``training`` says which rows to learn from;
    ``order`` is the longest run of words that is counted (2: pairs).
    base_score is the log10 probability under single words with half a count
    added, score that under the backoff model. A null or empty text is its end
    token only. Rows that repeat a doc_id are scored together as one document,
    as are rows without one.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    chunks = stored(texts.mapInArrow(_chunks, _CHUNK), "token-chunks")
    size, n_chunks = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda x, y: x + y)), F.count("*")).first()
    bits = max(0, (size or 0) // PART_TOKENS).bit_length()
    step = min(bits, FAN_BITS)
    counts = _corpus_counts(chunks.mapInArrow(_sent(order, step), _SENT), n_chunks, bits - step, step)
    release_shuffles(spark)

    tallies = {k: [0] * (LARGEST_DISCOUNTED + 3) for k in range(1, order + 1)}
    for r in counts.select("length", F.posexplode("tally")).groupBy("length", "pos").agg(F.sum("col").alias("n")).collect():  # 8 rows a length
        tallies[r["length"]][r["pos"]] = r["n"]
    scored = stored(chunks.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(_scored(tallies), _SCORED), "partial-scores")
    release_shuffles(spark)

    contexts = scored.where("kind = 'context'").groupBy("context").agg(F.max("n").alias("seen"), F.sum("x").alias("kept"), F.sum("y").alias("covered"))
    weights = contexts.select("context", F.log10((1 - F.col("kept") / F.col("seen")) / (1 - F.col("covered"))).alias("weight"))
    backoffs = scored.where("kind = 'backoff'").join(weights, "context", "left")
    backoffs = backoffs.select("doc_id", F.lit(0).alias("n"), F.lit(0).alias("n_known"), F.lit(0.0).alias("x"), (F.col("n") * F.coalesce("weight", F.lit(0.0))).alias("y"))
    parts = scored.where("kind = 'document'").select("doc_id", "n", "n_known", "x", "y").union(backoffs)
    return parts.groupBy("doc_id").agg(
        F.sum("n").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(tallies[1][1]).cast("long").alias("train_tokens"),
        F.sum("x").alias("base_score"), F.sum("y").alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document of the corpus; one fold in five is held out of the counts."""
    fold = crc32_of_id(F.col("doc_id"), FOLDS)
    held_out = F.coalesce(fold == HELD_OUT, F.lit(False))
    scores = text_scores(read_corpus(spark, folder, "documents").select("doc_id", "text"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
