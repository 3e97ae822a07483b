"""Token counts under a unigram tokenizer, with the scores of shared word beginnings computed once.

The distinct words of a batch, in sorted order, are a trie in depth-first order:
each word continues some prefix of the one before. A forward pass keeps, for
every character of the current path, the best score of a segmentation ending
there; moving on to the next word drops only what follows the common prefix.
The number of pieces at a word's last character is stored with the word.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from sparkstats.llm.encoding import tokenizer_file
from sparkstats.llm.tables import read_corpus

WORD_START = "▁"
MAX_KNOWN_WORDS = 600_000


def unigram_scores(path: str) -> dict[str, float]:
    """Log-probabilities for the pieces of a sentencepiece model, by Zipf's law over their rank.

    The model file orders its pieces from frequent to rare but stores no
    probabilities; special pieces and single bytes are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    # Single characters come last in the file although they are common; half the scale keeps them apart from rare words.
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not special(i)]
    total = math.log(sum(1 / (rank + 2) for rank in range(len(pieces))))
    return {piece: -math.log(rank + 2) - total for rank, piece in enumerate(pieces)}


class TokenCounter:
    """Counts the pieces of words in their likeliest segmentation; equal scores take the fewer pieces."""

    def __init__(self, scores: dict[str, float]):
        self.step: dict[tuple[int, str], int] = {}
        self.score: list[float | None] = [None]
        for piece, score in scores.items():
            node = 0
            for char in piece:
                after = self.step.get((node, char))
                if after is None:
                    after = self.step[node, char] = len(self.score)
                    self.score.append(None)
                node = after
            self.score[node] = score
        self.unknown = min(scores.values(), default=0.0) - 10.0
        self.known: dict[str, int] = {}

    def count(self, words: Iterable[str]) -> dict[str, int]:
        """The number of pieces of each word. A character in no piece counts as its UTF-8 bytes."""
        step, score = self.step, self.score
        out: dict[str, int] = {}
        best, pieces, partial, last = [0.0], [0], [[]], ""  # per character of the path: score, pieces, and unfinished pieces (place in the vocabulary, start)
        for word in sorted(words):
            same = len(os.path.commonprefix((last, word)))
            del best[same + 1 :], pieces[same + 1 :], partial[same + 1 :]
            for at in range(same, len(word)):
                char, open_, top, fewest = word[at], [], -math.inf, 0
                for node, start in (*partial[at], (0, at)):
                    after = step.get((node, char))
                    if after is None:
                        continue
                    open_.append((after, start))
                    own = score[after]
                    if own is not None:
                        s, n = best[start] + own, pieces[start] + 1
                        if s > top or s == top and n < fewest:
                            top, fewest = s, n
                if top == -math.inf:
                    size = len(char.encode("utf-8", "surrogatepass"))
                    top, fewest = best[at] + self.unknown * size, pieces[at] + size
                best.append(top)
                pieces.append(fewest)
                partial.append(open_)
            out[word] = pieces[-1]
            last = word
        return out

    def totals(self, texts: list[list[str]]) -> list[int]:
        """The pieces of each text, given as its words. Known words are remembered up to a limit."""
        new = self.count({w for words in texts for w in words if w not in self.known})
        if len(self.known) + len(new) > MAX_KNOWN_WORDS:
            return [sum(self.known[w] if w in self.known else new[w] for w in words) for words in texts]
        self.known.update(new)
        return [sum(map(self.known.__getitem__, words)) for words in texts]


_counters: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """Per document: doc_id, n_words, n_tokens under the unigram tokenizer built on the sentencepiece file ``model``.

    Words are runs of anything but white space, each preceded by a word mark.
    ``docs`` needs doc_id and text; a null or empty text has no tokens; every
    row gets its own result; other columns are ignored.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if model not in _counters:
            _counters[model] = TokenCounter(unigram_scores(model))
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                words = [(WORD_START + (f" {WORD_START}").join(text.split())).split(" ") if text and not text.isspace() else [] for text in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"], "n_words": list(map(len, words)), "n_tokens": _counters[model].totals(words)})

    return docs.select("doc_id", "text").mapInPandas(count, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document of the corpus."""
    return count_tokens(read_corpus(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
