"""Byte-pair encoding by speculation and verification.

Greedy longest match proposes a word's tokens.  The proposal is the exact
encoding if every adjacent pair would stay apart when encoded on its own, which
is checked for the pairs of many words at once.  Only words that fail are
merged step by step.  A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from fleetlens.llm.rows import map_rows

# The vocabulary's split pattern, with white space as Unicode defines it.
_S = r"\p{White_Space}"
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_S}\p{{L}}\p{{N}}]+|{_S}+(?![^{_S}])|{_S}+")
CACHE_WORDS = 300_000
_NEVER = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, inverted."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encoder and decoder for the JSON text of a byte-level BPE vocabulary."""

    def __init__(self, vocabulary: str) -> None:
        data, letters = json.loads(vocabulary), _byte_letters()
        model = data["model"]
        self.ids = {bytes(letters[c] for c in t): i for t, i in model["vocab"].items() if all(c in letters for c in t)}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        for text in self.special:
            self.ids.pop(text.encode(), None)
        size = 1 + max(*self.ids.values(), *self.special.values())
        self.bytes = [b""] * size
        for t, i in [*self.ids.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.bytes[i] = t
        self.longest = max(map(len, self.ids))
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.made = np.full(size, _NEVER)  # rank of the merge that makes a token
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = (bytes(letters[c] for c in t) for t in (pair.split(" ") if isinstance(pair, str) else pair))
            i, j, k = self.ids[a], self.ids[b], self.ids[a + b]
            self.ranks[i, j] = rank, k
            self.left[k], self.right[k], self.made[k] = i, j, rank
        keys = np.array([a * size + b for a, b in self.ranks])
        order = np.argsort(keys)
        self.keys, self.key_ranks, self.size = keys[order], np.array([r for r, _ in self.ranks.values()])[order], size
        self.marks = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.known: dict[str, list[int]] = {}

    def _greedy(self, word: bytes) -> list[int]:
        out, at, ids = [], 0, self.ids
        while at < len(word):
            end = min(len(word), at + self.longest)
            while word[at:end] not in ids:
                end -= 1
            out.append(ids[word[at:end]])
            at = end
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each pair of tokens would stay apart.

        Undo the merges that made the edges of a and b, latest first, and look
        for a merge across the border that would have come before them.
        """
        a, b, apart = a.copy(), b.copy(), np.ones(len(a), dtype=bool)
        used_a, used_b, todo = np.full(len(a), _NEVER), np.full(len(a), _NEVER), np.arange(len(a))
        while len(todo):
            x, y = a[todo], b[todo]
            key = x * self.size + y
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where(self.keys[at] == key, self.key_ranks[at], _NEVER)
            crossed = (rank < used_a[todo]) & ((rank <= used_b[todo]) & (rank < _NEVER))
            apart[todo[crossed]] = False
            from_a, from_b = np.where(self.left[x] >= 0, self.made[x], -1), np.where(self.left[y] >= 0, self.made[y], -1)
            go = ~crossed & ((from_a >= 0) | (from_b >= 0))
            open_a, open_b = todo[go & (from_a >= from_b)], todo[go & (from_a < from_b)]
            used_a[open_a], a[open_a] = self.made[a[open_a]], self.right[a[open_a]]
            used_b[open_b], b[open_b] = self.made[b[open_b]], self.left[b[open_b]]
            todo = todo[go]
        return apart

    def _merged(self, word: bytes) -> list[int]:
        """Exact merging: the earliest-ranked pair first, from the left."""
        parts, ranks, n = [self.ids[word[i:i + 1]] for i in range(len(word))], self.ranks, len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # Heap entries are rank * n + place, which order like pairs and compare faster.
        heap = [found[0] * n + i for i, pair in enumerate(zip(parts, parts[1:], strict=False)) if (found := ranks.get(pair))]
        heapify(heap)
        while heap:
            rank, i = divmod(heappop(heap), n)
            j = after[i]
            found = ranks.get((parts[i], parts[j])) if j < n else None
            if not found or found[0] != rank:  # a neighbour was merged meanwhile
                continue
            parts[i], parts[j], after[i] = found[1], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
                if found := ranks.get((parts[i], parts[after[i]])):
                    heappush(heap, found[0] * n + i)
            if before[i] >= 0 and (found := ranks.get((parts[before[i]], parts[i]))):
                heappush(heap, found[0] * n + before[i])
        return [p for p in parts if p >= 0]

    def _learn(self, words: list[str]) -> None:
        data = [w.encode("utf-8", "replace") for w in words]
        guesses = [self._greedy(w) for w in data]
        flat = np.array([i for g in guesses for i in g], dtype=np.int64)
        owner = np.repeat(np.arange(len(words)), [len(g) for g in guesses])
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, back = np.unique(flat[inner] * self.size + flat[inner + 1], return_inverse=True)
        wrong = set(owner[inner[~self.compatible(pairs // self.size, pairs % self.size)[back]]].tolist()) if len(pairs) else set()
        for k, word in enumerate(words):
            self.known[word] = self._merged(data[k]) if k in wrong else guesses[k]

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Token ids of each whole text; a special token's own text becomes that token."""
        for start in range(0, len(texts), 100):
            split = []
            for text in texts[start:start + 100]:
                words, at = [], 0
                for m in self.marks.finditer(text):
                    words += [*SPLIT.findall(text[at:m.start()]), m.group()]
                    at = m.end()
                split.append(words + SPLIT.findall(text[at:] if at else text))
            if len(self.known) > CACHE_WORDS:
                self.known.clear()
            self.known.update({t: [i] for t, i in self.special.items()})
            new = list(set().union(*split).difference(self.known))
            if new:
                self._learn(new)
            for words in split:
                ids: list[int] = []
                for part in map(self.known.__getitem__, words):
                    ids += part
                yield ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


def round_trip(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id, n_tokens and digests of the ids and of the text decoded from them."""
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = ByteBpe(vocabulary.value)
        names = list(map(str, range(bpe.size)))
        for frame in frames:
            rows = []
            for ids in bpe.encode([t or "" for t in frame["text"]]):
                listed = ",".join(map(names.__getitem__, ids)).encode()
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield out

    return map_rows(docs.select("doc_id", "text"), run, "n_tokens long, ids_sha256 string, decoded_sha256 string")
