"""The parts of the corpus operators that work on one text or one array, against plain versions of them."""

import os
import random

import numpy as np
import pytest

from sparkstats.llm import encoding, fingerprints, near_duplicates, packing, token_counts, token_files, toxicity

ODD_TEXTS = ["", " ", "a  b   c \n  d\t e  ", "x\x1cy z", "it's  'll 's\n\n\nhi \n", "é́ İI　ß", "<|endoftext|> hi", "Hello, WORLD!? ÀB, àb. ΟΔΟΣ x. a.b", "trail "]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_plain_tokenizer(name):
    own = encoding.Encoder(encoding.tokenizer_file(name))
    plain = [x.ids for x in own.tokenizer.encode_batch(ODD_TEXTS, add_special_tokens=False)]
    for _ in range(2):  # the second time from the cache
        assert [x.tolist() for x in own.encode(ODD_TEXTS)] == plain
    assert [x.tolist() for x in own.encode([None])] == [[]]


@pytest.mark.parametrize("n", [0, 1, 511, 512, 5000])
def test_codes_give_back_every_id(n):
    ids = np.random.default_rng(n).choice([0, 1, 255, 256, 65_535, 65_536, 2**32 - 1], n).astype(np.uint32)
    codes = token_files.Codes(token_files.write_codes(ids))
    assert len(codes) == n
    assert codes.range(0, n).tolist() == ids.tolist()
    for start in range(0, n, 97):
        assert codes[start] == ids[start]
        assert codes.range(start, min(n, start + 700)).tolist() == ids[start : start + 700].tolist()


@pytest.mark.parametrize("lengths", [[], [1], [2048], [5000, 1, 2047, 1024, 1024], list(range(1, 4000, 3)) * 2])
def test_packing_places_every_token_once(lengths):
    pieces = packing.pack(np.array(lengths, dtype=int))
    seen = [[] for _ in lengths]
    for p in pieces.itertuples():
        seen[p.document].append((p.start, p.length))
    for spans, length in zip(seen, lengths):
        at = 0
        for start, size in sorted(spans):
            assert start == at
            at += size
        assert at == length
    filled = pieces.groupby("sequence")["length"].sum()
    assert (filled != 2048).sum() <= 1 and (filled <= 2048).all()


def test_chunks_survive_an_insertion():
    rng = random.Random(1)
    text = " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta".split()) + str(rng.randrange(99)) for _ in range(3000))
    a, b = fingerprints.chunk_set(text), fingerprints.chunk_set("inserted " + text)
    assert fingerprints.likeness(a, b) > 0.95 and fingerprints.likeness(a, a) == 1.0
    assert fingerprints.chunks_of(fingerprints.fingerprint(a)).tolist() == a.tolist()
    assert fingerprints.likeness(fingerprints.chunk_set(""), a) == 0.0 and fingerprints.likeness(fingerprints.chunk_set(""), fingerprints.chunk_set("")) == 1.0


def test_trie_counts_equal_plain_dynamic_programming():
    scores = {"a": -2.0, "b": -2.5, "ab": -3.0, "abc": -6.0, "c": -1.0, "ca": -2.9}
    rng = random.Random(2)
    words = {"".join(rng.choice("abcx") for _ in range(rng.randrange(1, 9))) for _ in range(300)}

    def plain(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            ways = [(best[i][0] + scores[word[i:end]], best[i][1] - 1) for i in range(end) if word[i:end] in scores]
            best.append(max(ways) if ways else (best[-1][0] - 16.0, best[-1][1] - 1))
        return -best[-1][1]

    assert token_counts.TokenCounter(scores).count(words) == {w: plain(w) for w in words}


def test_outline_never_underestimates():
    rng = np.random.default_rng(3)
    for n, m, k in ((0, 5, 0), (3, 900, 2), (500, 600, 450)):
        both = rng.integers(0, 2**63, n + m - k, dtype=np.uint64)
        x, y = np.unique(both[:n]), np.unique(both[n - k :])
        assert near_duplicates.shared_at_most(near_duplicates.outline(x), near_duplicates.outline(y)) >= k


def test_spellings_are_restored():
    """Deliberately corrupted spellings, made up for the test."""
    text = "you are an idiot a stupid moron with pathetic trash ideas " * 50
    counts = np.zeros((toxicity.SIZE,) * 3)
    c = [0, 0, *(toxicity.ALPHABET.find(x) + 1 for x in text)]
    np.add.at(counts, (c[:-2], c[1:-1], c[2:]), 1)
    restorer = toxicity.Restorer(toxicity.log_model(counts))
    for written, meant in (("1d10t", "idiot"), ("stuuuupid", "stupid"), ("m.o.r.o.n", "moron"), ("tr@sh", "trash"), ("$tupid", "stupid"), ("ideas", "ideas"), ("i d i o t", "idiot")):
        assert restorer.read(written) == [meant]


def test_tokenizer_folder_comes_from_the_environment():
    assert encoding.tokenizer_file("x").startswith(os.environ["TOKENIZER_DIR"])
