"""Logistic mixing of hashed-context bit predictors, for many words at once.

A word is a sequence of bits, the first ones of its hash.  For each bit
several predictors know how often it was set after the same bits and in the
same context: none, the word before, the word before that, or both.  Their
predictions are added in the logistic domain with weights chosen by a gate,
which tells how often the most special context was seen.  A last step corrects
each mixed probability by how often such a prediction came true.

Learning is online: a part of the text is predicted with what the parts
before have taught, then the weights are moved and the part is counted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shoplens.llm.shingles import mix

BITS = 10
NODES = 1 << BITS
CONTEXT_BITS = 10
SLOTS = 1 << (BITS + CONTEXT_BITS)
KINDS = 4
GATES = 6
LEVELS = 32
# Mixed at once, so that all arrays stay in the processor's cache.
AT_ONCE = 1 << 15
RATE, FIRST_WEIGHT = 0.5, 0.4
# Added to the counts of set and unset bits.
PRIOR = 0.4
# Tables of predictions are made anew when this share of the counts is new.
RENEWED = 1.0


def word_bits(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - BITS)).astype(np.int32)


def contexts(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word and kind of context where its slots begin; ``first`` marks the words that begin a text."""
    before, earlier = np.zeros((2, len(words)), np.uint64)
    before[1:] = words[:-1]
    before[first] = 0
    earlier[1:] = before[:-1]
    earlier[first] = 0
    kinds = [before * np.uint64(3), earlier * np.uint64(5), before * np.uint64(7) + earlier * np.uint64(0x9E3779B97F4A7C15)]
    found = np.zeros((KINDS, len(words)), np.int32)
    for k, kind in enumerate(kinds, 1):
        found[k] = (mix(kind + np.uint64(k)) >> np.uint64(64 - CONTEXT_BITS)).astype(np.int32) << BITS
    return found


@dataclass
class Mixer:
    """Weights by bit, gate and predictor, and hits and uses of each level of the mixed prediction."""

    weights: np.ndarray
    hits: np.ndarray
    uses: np.ndarray

    @classmethod
    def new(cls) -> Mixer:
        weights = np.full((BITS, GATES, KINDS), FIRST_WEIGHT, np.float32)
        return cls(weights, np.zeros((BITS, LEVELS)), np.zeros((BITS, LEVELS)))


class Predictions:
    """What each slot predicts (the logarithm of the odds that a bit is set) and its gate.

    ``counts`` tells how often words of each class (their bits as a number)
    stood in each context.  A slot is a context with the bits so far, which
    are written behind a leading 1.
    """

    def __init__(self, counts: np.ndarray):
        seen = np.zeros((KINDS, SLOTS >> BITS, 2 * NODES), np.float32)
        seen[..., NODES:] = counts.reshape(KINDS, -1, NODES)
        for node in (1 << k for k in reversed(range(BITS))):
            seen[..., node:2 * node] = seen[..., 2 * node:4 * node:2] + seen[..., 2 * node + 1:4 * node:2]
        ones = seen[..., 1::2][..., :NODES].copy()
        ones[..., 0], seen = 0, seen[..., :NODES]
        self.odds = np.log((ones + PRIOR) / (seen - ones + PRIOR)).reshape(KINDS, -1)
        self.gate = np.minimum(np.log2(seen[-1] + 1) / 2, GATES - 1).astype(np.int8).ravel()


def log_probabilities(words: np.ndarray, slots: np.ndarray, known: Predictions, mixer: Mixer, learn: bool = False) -> np.ndarray:
    """The natural logarithm of each word's probability to have its bits; with ``learn`` the mixer moves on."""
    out = np.empty(len(words), np.float32)
    levels = np.arange(LEVELS)[None, :] / 2 - LEVELS / 4 + 0.25
    refined = (mixer.hits + 20 / (1 + np.exp(-levels))) / (mixer.uses + 20)
    refined = np.log(refined / (1 - refined)).astype(np.float32)
    for start in range(0, len(words), AT_ONCE):
        part = word_bits(words[start:start + AT_ONCE])
        own = slots[:, start:start + AT_ONCE]
        node, against = np.ones(len(part), np.int32), np.ones(len(part))
        for k in range(BITS):
            bit = part >> (BITS - 1 - k) & 1
            at = own + node
            inputs = [known.odds[j].take(at[j]) for j in range(KINDS)]
            gate = known.gate.take(at[-1])
            mixed = sum(mixer.weights[k, :, j].take(gate) * inputs[j] for j in range(KINDS))
            level = np.clip(mixed * 2 + LEVELS / 2, 0, LEVELS - 1).astype(np.int8)
            odds = (mixed + refined[k].take(level)) / 2
            against *= 1 + np.exp(np.where(bit, -odds, odds))
            if learn:
                error = bit - 1 / (1 + np.exp(-mixed))
                n = np.bincount(gate, minlength=GATES) + AT_ONCE / 64
                for j in range(KINDS):
                    mixer.weights[k, :, j] += RATE * np.bincount(gate, error * inputs[j], GATES) / n
                came = np.bincount(level * 2 + bit, minlength=2 * LEVELS).reshape(LEVELS, 2)
                mixer.uses[k] += came.sum(axis=1)
                mixer.hits[k] += came[:, 1]
            node = node * 2 + bit
        out[start:start + AT_ONCE] = -np.log(against)
    return out


class Learner:
    """Counts and a mixer that are learned from one part of the corpus after the other."""

    def __init__(self):
        self.counts = np.zeros((KINDS, SLOTS), np.int32)
        self.mixer, self.words, self.renewed = Mixer.new(), 0, 0
        self.known = Predictions(self.counts)

    def learn(self, words: np.ndarray, first: np.ndarray) -> None:
        slots = contexts(words, first)
        if self.words:
            log_probabilities(words, slots, self.known, self.mixer, learn=True)
        own = word_bits(words)
        for j in range(KINDS):
            self.counts[j] += np.bincount(slots[j] + own, minlength=SLOTS)
        self.words += len(words)
        if self.words > (1 + RENEWED) * self.renewed:
            self.known, self.renewed = Predictions(self.counts), self.words
