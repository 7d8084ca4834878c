"""License scanning with templates compiled into token automata.

A template is license wording in a small markup: ``[[...]]`` is an optional
region and ``{n}`` a replaceable one of up to n words.  A place is accepted if
all mandatory words follow exactly.  Words are runs of ASCII letters, digits
and any non-ASCII characters, with A-Z lower-cased.  Null texts have no words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from fleetlens.llm.rows import map_rows

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# License notices, by label.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license[[, ]] version 2.0",
    "mit": "released under the mit license",
    "mit-text": "permission is hereby granted[[, free of charge,]] to any person obtaining a copy of this software"
                " and associated documentation files [[(the {2})]] to deal in the software without restriction",
    "bsd": "redistribution and use in source and binary forms[[, with or without modification,]] are permitted"
           " provided that the following conditions are met",
    "gpl-notice": "licensed under the gnu [[{1}]] general public license[[, or]] version {1}",
    "cc-by-nc": "licensed under [[the]] cc by nc {1} {1}",
    "isc": "permission to use copy modify and[[/or]] distribute this software for any purpose with or without fee is hereby granted",
    "mpl-2.0": "subject to the terms of the mozilla public license [[{1}]] v 2.0",
    "copyright": "copyright [[c]] {6} all rights reserved",
}


class Automaton:
    """States are places in the template; a step reads one word or skips what may be skipped."""

    def __init__(self, template: str) -> None:
        self.words: list[str | None] = []  # None reads any word
        self.skips: dict[int, list[int]] = {}
        opened: list[int] = []
        for part in re.findall(r"\[\[|\]\]|\{\d+\}|[^\[\]{}]+", template):
            if part == "[[":
                opened.append(len(self.words))
            elif part == "]]":
                self.skips.setdefault(opened.pop(), []).append(len(self.words))
            elif part[0] == "{":
                end = len(self.words) + int(part[1:-1])
                for at in range(len(self.words), end):
                    self.skips.setdefault(at, []).append(end)
                self.words += [None] * int(part[1:-1])
            else:
                self.words += _WORD.findall(part)
        first = next((i for i in range(len(self.words)) if self.words[i] is None or i in self.skips), len(self.words))
        self.anchor = " " + " ".join(self.words[:first]) + " "

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for to in self.skips.get(todo.pop(), ()):
                if to not in states:
                    states.add(to)
                    todo.append(to)
        return states

    def end(self, words: list[str], at: int) -> int | None:
        """Where the shortest match that starts at word ``at`` ends, or None."""
        states = self._closed({0})
        while len(self.words) not in states:
            if at == len(words) or not states:
                return None
            states = self._closed({s + 1 for s in states if self.words[s] in (None, words[at])})
            at += 1
        return at


AUTOMATA = {label: Automaton(t) for label, t in TEMPLATES.items()}


def _starts(joined: str, phrase: str) -> Iterator[int]:
    """Indexes of the words at which ``phrase`` (with a blank at each end) starts."""
    at, counted, word = joined.find(phrase), 0, 0
    while at >= 0:
        word += joined.count(" ", counted, at)
        counted = at
        yield word
        at = joined.find(phrase, at + 1)


def scan(text: str) -> tuple[int, int, int | None, int | None, str, str, float]:
    """n_words, n_base, first_word, last_word, base_labels, labels, score."""
    words = _WORD.findall(text.translate(_LOWER) if not text.isascii() else text.lower())
    joined = " " + " ".join(words) + " "
    places, base, covered = [], set(), 0
    for phrase, label in PHRASES.items():
        if found := list(_starts(joined, f" {phrase} ")):
            places += found
            base.add(label)
            covered = max(covered, len(phrase.split()))
    labels = set(base)
    for label, automaton in AUTOMATA.items():
        if automaton.anchor in joined:
            for at in _starts(joined, automaton.anchor):
                if end := automaton.end(words, at):
                    labels.add(label)
                    covered = max(covered, end - at)
    score = 1 - 0.5 ** (covered / 2) if labels else 0.0
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License places and labels of every document."""
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = pd.DataFrame([scan(t or "") for t in frame["text"]], columns=names)
            out = out.astype({"first_word": "Int64", "last_word": "Int64"})
            out.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield out

    return map_rows(
        docs.select("doc_id", "text"), run, "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
