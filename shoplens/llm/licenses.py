"""Find licence notices in whole texts with a suffix automaton of their words.

One automaton holds every run of words of all phrases and notices.  A text is
read word by word; the automaton gives, at each word, the longest run ending
there that stands in some template.  Phrases are found that way wherever they
stand.  Long runs are chained if they follow each other in the same notice, so
a notice is still found with words changed or inserted, but not without the
words that tell it from others.  Of notices that overlap in a text, the one
with most words found counts.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.license_texts import NOTICES, PHRASES
from shoplens.llm.shingles import text_parts
from shoplens.sources.tables import read_table

# Runs of fewer words aren't chained.
LONG_RUN = 4
# Most words between two runs of a chain, in the text and in the notice.
MOST_BETWEEN = 12
# Share of a notice's words that a chain must cover.
COVERED = 0.75
ROWS_AT_ONCE = 512

# Words are made of digits, letters (A to Z in lower case) and the bytes of all non-ASCII characters.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def distinguishing(notice: str) -> list[tuple[int, int]]:
    """Places, counted in words, of the parts of a notice in square brackets."""
    edges = [len(words(notice[:m.start()].encode())) for m in re.finditer(r"[\[\]]", notice)]
    return list(zip(edges[::2], edges[1::2]))


@dataclass
class State:
    """Runs of words that end at the same places of the templates."""
    length: int
    link: int
    next: dict[int, int] = field(default_factory=dict)
    ends: set[tuple[int, int]] = field(default_factory=set)


class Automaton:
    """All runs of words of several templates; the first ones are phrases, the others notices."""

    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, Sequence[str]]):
        texts = [*phrases.items(), *((label, text) for label, several in notices.items() for text in several)]
        templates = [words(text.encode()) for _, text in texts]
        self.labels, self.sizes, self.n_phrases = [label for label, _ in texts], list(map(len, templates)), len(phrases)
        self.needed = [distinguishing(text) for _, text in texts]
        self.vocabulary: dict[bytes, int] = {}
        self.states = [State(0, -1)]
        last_states = []
        for k, template in enumerate(templates):
            at = 0
            for n, word in enumerate(template, 1):
                at = self._extend(at, self.vocabulary.setdefault(word, len(self.vocabulary)))
                self.states[at].ends.add((k, n))
            last_states.append(at)
        # Shorter runs also end wherever the longer ones that they close do.
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            self.states[state.link].ends |= state.ends
        # Whole templates that the longest run of each state ends with.
        whole: dict[int, list[int]] = {}
        for k, state in enumerate(last_states):
            whole.setdefault(state, []).append(k)
        self.closing = [[k for s in self._suffixes(i) for k in whole.get(s, [])] for i in range(len(self.states))]
        self.places: dict[int, list[tuple[int, int, list[int]]]] = {}

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        if word in states[last].next:
            return self._shorter(last, word)
        states.append(State(states[last].length + 1, 0))
        new, at = len(states) - 1, last
        while at >= 0 and word not in states[at].next:
            states[at].next[word] = new
            at = states[at].link
        if at >= 0:
            states[new].link = self._shorter(at, word)
        return new

    def _shorter(self, at: int, word: int) -> int:
        """The state after ``word`` whose longest run is one word longer than that of ``at``."""
        states = self.states
        after = states[at].next[word]
        if states[after].length == states[at].length + 1:
            return after
        states.append(State(states[at].length + 1, states[after].link, dict(states[after].next)))
        new = states[after].link = len(states) - 1
        while at >= 0 and states[at].next.get(word) == after:
            states[at].next[word] = new
            at = states[at].link
        return new

    def _suffixes(self, state: int) -> Iterator[int]:
        """A state and those of the shorter runs that it ends with."""
        while state > 0:
            yield state
            state = self.states[state].link

    def notices(self, state: int) -> list[tuple[int, int, list[int]]]:
        """For each notice that has a long end of a state's runs: the notice, the end's length, and where it stands."""
        if state not in self.places:
            longest: dict[int, tuple[int, list[int]]] = {}
            for s in self._suffixes(state):
                if self.states[s].length < LONG_RUN:
                    break
                own: dict[int, list[int]] = {}
                for k, n in self.states[s].ends:
                    if k >= self.n_phrases and k not in longest:
                        own.setdefault(k, []).append(n)
                longest |= {k: (self.states[s].length, ends) for k, ends in own.items()}
            self.places[state] = [(k, length, ends) for k, (length, ends) in longest.items()]
        return self.places[state]

    def runs(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """For each known word its place, and length and state of the longest run that ends there.

        The last item is the number of words with a run of length 0.
        """
        states, n_words, last, state, length = self.states, 0, -1, 0, 0
        for part in text_parts(text):
            found = words(part)
            ids = np.fromiter((self.vocabulary.get(w, -1) for w in found), np.int64, len(found))
            known = np.flatnonzero(ids >= 0)
            for at, word in zip((known + n_words).tolist(), ids[known].tolist()):
                if at != last + 1:
                    state = length = 0
                while word not in states[state].next:
                    state = states[state].link
                    length = states[state].length
                state, length, last = states[state].next[word], length + 1, at
                yield at, length, state
            n_words += len(found)
        yield n_words, 0, 0


class Chains:
    """Long runs of words joined to covered spans, for each notice the one that is still open."""

    def __init__(self, automaton: Automaton):
        self.automaton = automaton
        self.open: dict[int, list[int]] = {}
        self.seen: dict[int, set[tuple[int, int]]] = {}
        self.found: list[tuple[int, int, int, int]] = []

    def add(self, end: int, run: int, state: int) -> None:
        for k, longest, ends in self.automaton.notices(state):
            length, chain = min(run, longest), self.open.get(k)
            if chain:
                _, reached, _, notice_reached = chain
                # Words that the chain has already are not counted twice.
                own = min(length, end - reached)
                fitting = [n for n in ends if 0 <= n - own - notice_reached <= MOST_BETWEEN]
                if own > 0 and end - own - reached <= MOST_BETWEEN and fitting:
                    chain[1], chain[2], chain[3] = end, chain[2] + own, min(fitting)
                    self._see(k, length, chain[3])
                    continue
                if own < length and min(ends) > notice_reached:
                    continue
                self.close(k)
            self.open[k] = [end - length, end, length, min(ends)]
            self.seen[k] = set()
            self._see(k, length, min(ends))

    def _see(self, k: int, length: int, end: int) -> None:
        self.seen[k] |= {(a, b) for a, b in self.automaton.needed[k] if end - length <= a and b <= end}

    def close(self, k: int) -> None:
        first, end, covered, _ = self.open.pop(k)
        if covered >= COVERED * self.automaton.sizes[k] and len(self.seen[k]) == len(self.automaton.needed[k]):
            self.found.append((k, first, end, covered))

    def best(self) -> list[tuple[int, int, int, int]]:
        """Of overlapping spans those with most words found, in the order of the text."""
        kept: list[tuple[int, int, int, int]] = []
        for c in sorted(self.found, key=lambda c: (-c[3], self.automaton.sizes[c[0]], c[1])):
            at = bisect(kept, c[1], key=lambda o: o[1])
            if (at == 0 or kept[at - 1][2] <= c[1]) and (at == len(kept) or c[2] <= kept[at][1]):
                kept.insert(at, c)
        return kept


def scan(text: bytes, automaton: Automaton) -> tuple[int, list[dict], list[dict]]:
    """Number of words, places of phrases, and spans of notices of a text."""
    phrases, chains, before = [], Chains(automaton), (-1, 0, 0)
    for at, length, state in automaton.runs(text):
        if (at, length) != (before[0] + 1, before[1] + 1) and before[1] >= LONG_RUN:
            chains.add(before[0] + 1, before[1], before[2])
        for k in automaton.closing[state]:
            size = automaton.sizes[k]
            if size <= length and k < automaton.n_phrases:
                phrases.append({"label": automaton.labels[k], "start": at - size + 1})
            elif size <= length:
                # A run that goes on in another notice can hide the end of this one from the chains.
                chains.found.append((k, at - size + 1, at + 1, size))
        before = at, length, state
    for k in list(chains.open):
        chains.close(k)
    spans = [{"label": automaton.labels[k], "start": first, "end": end, "covered": covered / automaton.sizes[k]}
             for k, first, end, covered in chains.best()]
    return before[0], phrases, spans


@lru_cache(maxsize=1)
def _usual() -> Automaton:
    return Automaton(PHRASES, NOTICES)


RESULT = ("doc_id bigint, n_words bigint, phrases array<struct<label:string,start:bigint>>, "
          "notices array<struct<label:string,start:bigint,end:bigint,covered:double>>")
_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()),
    ("phrases", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))),
    ("notices", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())])))])


def find_licenses(docs: DataFrame) -> DataFrame:
    """Places of licence phrases and spans of notices in each row's whole text, counted in words.

    Returns ``doc_id``, ``n_words``, ``phrases`` and ``notices`` for every
    row; ``covered`` is the share of the notice's words that was found.  A
    null text is empty.  Other columns are ignored.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _usual()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                rows = [scan(text, automaton) for text in part.column("text").cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array([r[i] for r in rows], _ARROW.types[i + 1]) for i in range(3))], schema=_ARROW)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(found, RESULT)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or carries.

    ``base_labels`` are those of phrases; ``labels`` also has those of
    notices.  ``score`` is the largest share of a phrase or notice found.
    """
    found = find_licenses(read_table(spark, data_dir, "documents"))

    def listed(*arrays: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(f"{a}.label") for a in arrays]))), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        listed("phrases").alias("base_labels"), listed("phrases", "notices").alias("labels"),
        F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max("notices.covered"), F.lit(0.0))).alias("score"))
