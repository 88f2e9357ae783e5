"""Fingerprints of word runs: equal for equal runs wherever they stand, and different for others."""

from __future__ import annotations

import random

from ledgerframe.llm.quality import term_counts
from ledgerframe.llm.wordhash import WordText


def test_runs_are_told_apart_in_texts_of_many_blocks():
    rng = random.Random(1)
    words = [rng.choice(["a", "bb", "ccc", "é" * 40]) for _ in range(60_000)]
    for length in (1, 3):
        runs = [tuple(words[at:at + length]) for at in range(len(words) - length + 1)]
        prints = WordText(" \t\n".join(words).encode()).windows(length).tolist()
        assert len(prints) == len(runs) and len(set(prints)) == len(set(runs)) == len(set(zip(runs, prints)))


def test_sequences_that_defeat_powers_of_two_are_told_apart():
    sequence = "a"
    for _ in range(12):
        sequence += sequence.translate({97: 98, 98: 97})
    mirrored = sequence.translate({97: 98, 98: 97})
    assert WordText(sequence.encode()).windows(1) != WordText(mirrored.encode()).windows(1)


def test_texts_without_a_window():
    assert WordText(b"").windows(1).size == WordText(b" \n").windows(1).size == WordText(b"one two").windows(3).size == 0


def test_texts_of_one_shape_differ_by_their_words():
    assert (term_counts("good words here") != term_counts("poor lines left")).any()
