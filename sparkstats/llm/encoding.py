"""Token ids of whole texts by the tokenizers library, each distinct piece encoded once per worker.

Most of a corpus repeats the same words. Where a tokenizer's own rules guarantee
that a token never spans the end of a word and the white space after it, texts
are cut there. A chunk's distinct pieces are looked up in a bounded cache, new
ones are encoded, and the ids are put together for all its texts at once. The
ids always equal those of the plain encoder.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core

#: A worker remembers the ids of about this many pieces in each of two generations, at some 190 bytes a piece.
CACHED_PIECES = 300_000
_LONGEST_CACHED = 60
_CHUNK_CHARS = 1 << 20

#: Three white-space characters in a row, or two at the end: cutting before each could part a token.
_LONG_SPACE = r"[\p{Z}\x09-\x0D\x1C-\x1F\x{85}]{2}(?:[\p{Z}\x09-\x0D\x1C-\x1F\x{85}]|\z)"
#: White space with the word after it.
_SPACED_WORD = re.compile(r"\s*\S+|\s+")
#: Latin letters, all but one with a simple lower case, and closing punctuation: no token spans the two.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_MARKS = ".,;:!?"
_PLAIN = rf"\A\n? ?[{_LETTERS}]{{1,50}}[{_MARKS}]*\z"
_NO_MARKS = "\n " + "".join(c for c in map(chr, range(0x250)) if re.match(f"[{_LETTERS}]", c))


def _take(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``flat`` with these starts and sizes, one after the other, and where each begins and the last ends."""
    end = np.concatenate(([0], np.cumsum(size)))
    kind = np.int32 if max(end[-1], len(flat)) < 1 << 31 else np.int64  # half the memory for all but a single huge text
    place = np.repeat((start - end[:-1]).astype(kind), size)
    place += np.arange(end[-1], dtype=kind)
    return flat[place], end


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself, or the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(0x100 + others.index(b)) for b in range(256)]


class Encoder:
    """Encodes texts with the tokenizer in the JSON file ``path``; strings of special tokens count as ordinary text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.kind = "H" if self.dtype.itemsize == 2 else "I"
        steps = self.tokenizer.pre_tokenizer and json.loads(self.tokenizer.pre_tokenizer.__getstate__()) or {}
        first, *_, last = steps.get("pretokenizers") or [steps, steps]
        self.keeps_space = self.tokenizer.normalizer is None and steps.get("type") == "ByteLevel" and steps.get("use_regex") and not steps.get("add_prefix_space")
        self.drops_space = first.get("type") == "Split" and first.get("invert") and " " not in first["pattern"].get("Regex", " ") and last.get("type") == "ByteLevel"
        self.letters = _byte_letters()
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encoded(self, pieces: list[str]) -> list[bytes]:
        return [array(self.kind, x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _word(self, word: str) -> bytes:
        """The ids of a plain word, which needs none of the tokenizer's normalising and splitting."""
        spelled = word.replace(" ", self.letters[32]) if word.isascii() else "".join(map(self.letters.__getitem__, word.encode()))
        return array(self.kind, [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()

    def _known(self, pieces: list[str], encoded: Callable[[list[str]], Iterable[bytes]]) -> list[bytes]:
        """The ids of distinct pieces, from the cache or else by ``encoded``."""
        recent = self.recent
        missed = [piece for piece, ids in zip(pieces, map(recent.get, pieces)) if ids is None]
        older = list(map(self.older.get, missed))
        new = [piece for piece, ids in zip(missed, older) if ids is None]
        recent.update(zip(missed, older))
        recent.update(zip(new, encoded(new)))
        found = list(map(recent.get, pieces))
        for piece in missed:
            if len(piece) > _LONGEST_CACHED:
                del recent[piece]
        if len(recent) > CACHED_PIECES:  # pieces not met since the last turn are forgotten
            self.older, self.recent = recent, {}
        return found

    def _ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after the other, and where each piece's begin and the last one's end.

        Plain words are looked up without the line end before them and the punctuation after them.
        """
        plain = pc.match_substring_regex(pieces, _PLAIN)
        whole = pieces.filter(plain)
        words, marks = pc.utf8_trim(whole, "\n" + _MARKS), pc.utf8_ltrim(whole, _NO_MARKS).dictionary_encode()
        words = (pc.utf8_lower(words) if self.drops_space else words).dictionary_encode()
        ids = self._known(words.dictionary.to_pylist(), lambda new: map(self._word, new))
        ids += self._known(pieces.filter(pc.invert(plain)).to_pylist(), self._encoded)
        n = len(ids)
        ids += self._encoded(["", "" if self.drops_space else "\n", *marks.dictionary.to_pylist()])
        parts = np.full((len(pieces), 3), n)  # a line end, a word or other piece, and punctuation; n stands for none
        simple = plain.to_numpy(zero_copy_only=False)
        parts[simple, 0] += pc.starts_with(whole, "\n").to_numpy(zero_copy_only=False)
        parts[simple, 1] = words.indices.to_numpy()
        parts[~simple, 1] = np.arange(len(words.dictionary), n)
        parts[simple, 2] = n + 2 + marks.indices.to_numpy()
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // self.dtype.itemsize
        flat, end = _take(np.frombuffer(b"".join(ids), self.dtype), (np.cumsum(size) - size)[parts.ravel()], size[parts.ravel()])
        return flat, end[::3]

    def _chunk(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of texts that may be cut before each blank and line end."""
        cut = pc.split_pattern(pa.array([t.replace("\n", " \n" if self.keeps_space else " ") for t in texts], pa.large_string()), " ")
        words = cut.flatten().dictionary_encode()
        pieces, which, begin = words.dictionary, words.indices.to_numpy().copy(), cut.offsets.to_numpy()
        if self.keeps_space:  # all pieces but each text's first follow a blank, unless they start a line
            first, place = np.unique(which[begin[:-1]], return_inverse=True)
            which[begin[:-1]] = len(pieces) + place
            spaced = pc.if_else(pc.starts_with(pieces, "\n"), pieces, pc.binary_join_element_wise(pa.scalar("", pieces.type), pieces, pa.scalar(" ", pieces.type)))
            pieces = pa.concat_arrays([spaced, pieces.take(first)])
        flat, begins = self._ids(pieces)
        del pieces, words, cut
        out, end = _take(flat, begins[which], np.diff(begins)[which])
        return np.split(out, end[begin[1:-1]])

    def _some(self, texts: list[str]) -> list[np.ndarray]:
        if self.drops_space:
            return self._chunk(texts)
        if not self.keeps_space:
            return [np.array(x.ids, self.dtype) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        spaced = pc.match_substring_regex(pa.array(texts, pa.large_string()), _LONG_SPACE).to_pylist()
        simple = [t for t, s in zip(texts, spaced) if not s]
        cut = iter(self._chunk(simple) if simple else ())
        return [self._ids(pa.array(_SPACED_WORD.findall(t), pa.large_string()))[0] if s else next(cut) for t, s in zip(texts, spaced)]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Yields the ids of each text (null: none), working on a bounded number of characters at a time."""
        held: list[str] = []
        size = 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= _CHUNK_CHARS:
                yield from self._some(held)
                held, size = [], 0
                pa.default_memory_pool().release_unused()  # Arrow would keep the memory of each chunk's largest step
        if held:
            yield from self._some(held)


def encoder(path: str) -> Encoder:
    """The worker's encoder for ``path``; it stays loaded while the worker lives.

    This package travels to the workers by value, so its own globals start anew
    with every task. The encoders are kept on the tokenizers module, which stays.
    """
    import tokenizers

    loaded = tokenizers.__dict__.setdefault("_sparkstats_encoders", {})
    if path not in loaded:
        loaded[path] = Encoder(path)
    return loaded[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
