"""Restoring obfuscated words in runs of any length; the words are made up for the tests."""

import numpy as np

from sparkstats.llm import toxicity


def _model(words: list[str]) -> np.ndarray:
    counts = np.zeros((toxicity.SIZE,) * 3)
    for word in words:
        letters = [0, 0, *(toxicity.ALPHABET.index(c) + 1 for c in word), 0, 0]
        for triple in zip(letters, letters[1:], letters[2:]):
            counts[triple] += 50
    return toxicity.log_model(counts)


def test_a_word_across_the_settling_point_is_restored(monkeypatch):
    restorer = toxicity.Restorer(_model(["grumbo", "talk", "of", "the"]))
    for before in range(50, 70):
        run = "talk-" * (before // 5) + "x" * (before % 5) + "-gr|_|mb0-gr.u.m.b.0" + "-talk" * 30
        settled = restorer.decode(run)
        with monkeypatch.context() as patch:
            patch.setattr(toxicity, "_LONGEST_CACHED", 10**9)
            assert settled == restorer.decode(run)
        assert "grumbo" in settled.replace(" ", "")
