"""Toxicity scores that see through obfuscated spelling.

Writers hide insults as "1d10t", "i d i o t" or "iiidiot". Each suspicious
spelling is read as the output of a noisy channel: every character may stand for
itself, for a letter it resembles, or for nothing (a separator, a repeated
letter). The Viterbi path through that lattice, under a character language model
counted over the whole corpus, is the restored spelling. Scores come from words
and word beginnings whose presence in restored, labelled texts tells toxic from
harmless ones.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.llm.tables import collected, crc32_of_id, read_corpus, stored

FOLDS = 5
#: The classifier is fitted on at most this many labelled documents, those with the smallest hashed ids.
MAX_TRAINING_DOCUMENTS = 20_000

#: Letters that the character model tells apart; everything else is a word boundary.
ALPHABET = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿœ"
SIZE = len(ALPHABET) + 1

#: What a character may stand for besides itself.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l"}
SEPARATORS = " .-_*~'"
#: Channel costs in nats: a look-alike, a dropped separator, a dropped repeat, a character kept as a boundary.
COSTS = {"lookalike": 0.7, "separator": 0.5, "repeat": 3.0, "boundary": 8.0}

_LETTERS = "a-zA-Zß-öø-ÿÀ-ÖØ-Þœ"
_SPACED = re.compile(r"(?<!\S)[^\s.,;:|](?:[ ._\-*~][^\s.,;:|]){2,}(?!\S)")
_ODD = re.compile(rf"[{_LETTERS}][^{_LETTERS},;:]+[{_LETTERS}]|[0-9@$€£|+][{_LETTERS}]|[{_LETTERS}][0-9@$€£+]|([{_LETTERS}])\1\1")
_EDGES = re.compile(r"^[\"'(\[{<#*%&>.,;:!?]+|(?:([#*$%&|<>!?])\1+|[\"')\]}>.,;:!?|])+$")
#: Longer spellings are decoded like all others, but not remembered.
_LONGEST_CACHED = 64


def letter_trigrams(docs: DataFrame) -> np.ndarray:
    """Counts of letter triples over every whole text: a table of fixed size, boundaries included."""
    classes = np.zeros(0x250, np.int64)
    for i, letter in enumerate(ALPHABET, 1):
        classes[ord(letter)] = i
        if len(letter.upper()) == 1 and ord(letter.upper()) < len(classes):
            classes[ord(letter.upper())] = i

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SIZE**3, np.int64)
        for batch in batches:
            for text in batch["text"].dropna():
                points = np.frombuffer(f"  {text}  ".encode("utf-32-le", "surrogatepass"), np.uint32)
                c = classes[np.where(points < len(classes), points, 0)]
                triples = (c[:-2] * SIZE + c[1:-1]) * SIZE + c[2:]
                total += np.bincount(triples, minlength=SIZE**3)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"triple": found, "n": total[found]})

    rows = collected(docs.select("text").mapInPandas(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")))
    out = np.zeros(SIZE**3)
    out[rows["triple"]] = rows["n"]
    return out.reshape(SIZE, SIZE, SIZE)


def log_model(counts: np.ndarray) -> np.ndarray:
    """log P(letter | two letters before), interpolated with the shorter contexts."""
    one = (counts.sum((0, 1)) + 1) / (counts.sum() + SIZE)
    two = (counts.sum(0) + 20 * one) / (counts.sum(0).sum(1, keepdims=True) + 20)
    return np.log((counts + 20 * two[None]) / (counts.sum(2, keepdims=True) + 20))


class Restorer:
    """Restores obfuscated spellings under a character model; keeps recent answers."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self.remembered = lru_cache(20_000)(self.decode)

    def decode(self, span: str) -> str:
        """The likeliest letters behind ``span`` (lower case); boundaries become spaces."""
        paths = {(0, 0): (0.0, "")}
        settled = []
        for place, char in enumerate(span + " "):
            if place % _LONGEST_CACHED == _LONGEST_CACHED - 1:  # what all paths agree on is settled, so long spans stay cheap
                settled.append(commonprefix([text for _, text in paths.values()]))
                paths = {state: (score, text[len(settled[-1]) :]) for state, (score, text) in paths.items()}
            own = ALPHABET.find(char) + 1
            readings = [(own, char, 0.0)] if own else [(0, " ", COSTS["boundary"] if char in LOOKALIKES or char in SEPARATORS else 0.0)]
            readings += [(ALPHABET.index(x) + 1, x, COSTS["lookalike"]) for x in LOOKALIKES.get(char, "")]
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, out) in paths.items():
                row = self.model[a][b]
                steps = [((b, i), score - cost + row[i], out + x) for i, x, cost in readings]
                if own and own == b:
                    steps.append(((a, b), score - COSTS["repeat"], out))
                if char in SEPARATORS:
                    steps.append(((a, b), score - COSTS["separator"], out))
                for state, s, text in steps:
                    if state not in after or s > after[state][0]:
                        after[state] = (s, text)
            paths = after
        return "".join([*settled, max(paths.values())[1]]).strip()

    def read(self, word: str) -> list[str]:
        """The restored words behind one lower-case word, without outer punctuation."""
        if not word.isalpha():
            word = _EDGES.sub("", word)
        if not _ODD.search(word):
            return [word]
        return (self.remembered if len(word) <= _LONGEST_CACHED else self.decode)(word).split()


class Memo(dict):
    """Remembers the answers of ``answer``; forgets them all when ``limit`` is reached."""

    def __init__(self, answer, limit: int = 100_000):
        super().__init__()
        self.answer, self.limit = answer, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self.answer(key)
        if len(key) <= _LONGEST_CACHED:
            self[key] = value
        return value


def spellings(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, and its runs of spaced-out single characters."""
    text = (text or "").lower()
    return {*text.split(), *(m[0] for m in _SPACED.finditer(text))}


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, which catch inflected insults."""
    return [f"={word}", *(f"^{word[:k]}" for k in (4, 5, 6) if len(word) >= k)]


def _weights(rows: pd.DataFrame, toxic: str, clean: str) -> tuple[float, dict[str, float]]:
    """Prior log-odds, and per feature the lower end of its log-odds ratio where that is positive.

    The lower end of a 90 % interval keeps features seen a few times by chance small.
    """
    size = rows[rows["feature"] == ""]
    n_toxic, n_clean = float(size[toxic].sum()), float(size[clean].sum())
    a, b = rows[toxic] + 0.5, rows[clean] + 0.5
    low = np.log(a / (n_toxic + 1)) - np.log(b / (n_clean + 1)) - 1.645 * np.sqrt(1 / a + 1 / b)
    use = (low > 0) & (rows["feature"] != "")
    return math.log((n_toxic + 1) / (n_clean + 1)), dict(zip(rows["feature"][use], low[use]))


def calibration(evidence: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[float, float]:
    """Intercept and slope of a logistic fit of labels on evidence, drawn towards (prior, 1) when there are few labels."""
    x = np.stack([np.ones_like(evidence), evidence], 1)
    w = start = np.array([prior, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (toxic - p) - (w - start)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.eye(2), gradient)
        w = w + step * min(1.0, 2 / (np.abs(step).max() + 1e-12))
    return float(w[0]), max(float(w[1]), 1e-3)


class Scorer:
    """The evidence for toxicity in a text: that of its most telling restored word."""

    def __init__(self, model: np.ndarray, weights: dict[str, float]):
        restorer = Restorer(model)
        known = weights.get
        self.best = Memo(lambda spelling: max((known(f, 0.0) for w in restorer.read(spelling) for f in word_features(w)), default=0.0))

    def __call__(self, text: str | None) -> float:
        return max(map(self.best.__getitem__, spellings(text)), default=0.0)


def fit_classifier(texts: DataFrame, model: Broadcast) -> tuple[float, float, dict[str, float]]:
    """(intercept, slope, feature weights) learned from ``texts``: text, toxic (0 or 1) and part.

    Weights come from all parts. How much evidence makes a text toxic is read
    off part 0, scored with weights from the other parts alone.
    """

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(model.value)
        for batch in batches:
            for text, toxic, part in zip(batch["text"], batch["toxic"], batch["part"]):
                found = sorted({f for s in spellings(text) for w in restorer.read(s) for f in word_features(w)})
                yield pd.DataFrame({"feature": [*found, ""], "toxic": int(toxic), "fit": int(part != 0)})

    toxic, fit = F.col("toxic"), F.col("fit")
    sums = {"toxic": toxic, "clean": 1 - toxic, "fit_toxic": toxic * fit, "fit_clean": (1 - toxic) * fit}
    counts = texts.mapInPandas(features, "feature string, toxic int, fit int").groupBy("feature").agg(*(F.sum(v).alias(k) for k, v in sums.items()))
    rows = collected(counts.where("toxic > 2 and toxic > clean / 4 or feature = ''"))
    prior, weights = _weights(rows, "toxic", "clean")
    _, fitted = _weights(rows, "fit_toxic", "fit_clean")

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = Scorer(model.value, fitted)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "evidence": [score(t) for t in batch["text"]]})

    held = collected(texts.where("part = 0").mapInPandas(evidence, "toxic int, evidence double"))  # a part of the bounded sample
    return *calibration(held["evidence"].to_numpy(float), held["toxic"].to_numpy(float), prior), weights


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_training: int = MAX_TRAINING_DOCUMENTS) -> DataFrame:
    """``docs`` with score (0 to 1, higher: likelier toxic) and predicted (1 from 0.5).

    ``docs`` needs doc_id and text; ``labels`` needs doc_id and toxic. Labels
    are learned only from documents outside fold 0 of crc32_of_id; the text is
    the only input of a score. A null or empty text scores the prior; null
    labels are ignored; without labels all scores are equal. Columns of
    ``docs`` named score or predicted are replaced.
    """
    docs = docs.drop("score", "predicted")
    model = docs.sparkSession.sparkContext.broadcast(log_model(letter_trigrams(docs)))
    chosen = labels.where("toxic is not null and doc_id is not null").where(crc32_of_id(F.col("doc_id"), FOLDS) != 0)
    chosen = chosen.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training)
    chosen = chosen.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4)).cast("int"))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"), "part")  # bounded by max_training
    fitted = docs.sparkSession.sparkContext.broadcast(fit_classifier(stored(texts, "labelled-texts"), model))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        intercept, slope, weights = fitted.value
        evidence = Scorer(model.value, weights)
        for batch in batches:
            yield pd.Series(1 / (1 + np.exp(-intercept - slope * np.array([evidence(t) for t in batch], dtype=float))))

    # Declared nondeterministic so that a filter on the prediction does not score every text twice.
    scored = docs.withColumn("score", score.asNondeterministic()("text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the documents whose labels were held out marked."""
    docs, labels = (read_corpus(spark, folder, name) for name in ("documents", "labels"))
    held_out = crc32_of_id(F.col("doc_id"), FOLDS) == 0
    return toxicity_scores(docs.select("doc_id", "text"), labels).select("doc_id", held_out.alias("held_out"), "score", "predicted")
