"""Packing tokenised documents into sequences: best fit, then local search.

Spark tokenises the texts and deals the pieces into groups.  Each group is
packed by best fit and improved by moving, one-for-one and two-for-one
exchanges among all its bins, until none increases their squared fill or no
packing can have fewer bins.  Bins that
stay less than full are opened again and packed together with those of other
groups, until one group is left or a turn saves no bin; then they stay as they
are.  A null text counts as empty: one end token.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heappop, heappush
from itertools import combinations, compress
from operator import not_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers
from tokenizers.normalizers import Sequence

from fleetlens.llm.rows import map_rows
from fleetlens.session import materialize

LENGTH = 2048
GROUP_PIECES = 20_000  # pieces that one task packs, about
CACHE_WORDS = 400_000
MARK = "<|endoftext|>"


# The vocabulary's own split of a lower-cased text, for Latin-1 texts, whose letters and digits are few.
_LETTERS, _DIGITS = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾"
_PIECE = re.compile(rf"[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[{_DIGITS}]|[^\x09-\x0D\x20\x85\xA0{_LETTERS}{_DIGITS}]+")


class WordEncoder:
    """Token ids of whole texts as bytes; each distinct piece of text is encoded once.

    The vocabulary drops white space and never joins words, so a text's ids are
    those of its pieces, one after another.  Latin-1 texts, which need no
    composition, are lower-cased and cut as the vocabulary does it; other texts
    are cut at blanks, and the vocabulary does the rest.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer, self.known = Tokenizer.from_str(vocabulary), {}
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.mark = self.tokenizer.token_to_id(MARK)
        self.merger = Tokenizer.from_str(vocabulary)  # for pieces that are already lower-cased and cut
        self.merger.no_padding()
        self.merger.no_truncation()
        self.merger.normalizer = Sequence([])
        self.merger.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)  # tokens that end a piece
        for token, i in self.tokenizer.get_vocab().items():
            self.last[i] = token.endswith("</w>")

    def _keep(self, words: list[str], ids: np.ndarray, starts: Iterable[int], ends: Iterable[int]) -> None:
        for w, a, b in zip(words, starts, ends, strict=True):
            self.known[w] = ids[a:b].tobytes()

    def _learn_pieces(self, pieces: list[str]) -> None:
        for start in range(0, len(pieces), 500):
            some = pieces[start:start + 500]
            ids = np.array(self.merger.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = np.flatnonzero(self.last[ids]) + 1
            self._keep(some, ids, [0, *ends[:-1]], ends)

    def _learn_words(self, words: list[str]) -> None:
        plain = [w for w in words if "<|" not in w and "|>" not in w]
        for start in range(0, len(plain), 500):
            some = plain[start:start + 500]
            ids = np.array(self.tokenizer.encode(MARK.join(some), add_special_tokens=False).ids, dtype="<u4")
            cuts = np.flatnonzero(ids == self.mark)
            self._keep(some, ids, [0, *(cuts + 1)], [*cuts, len(ids)])
        for w in words:
            if w not in self.known:
                self.known[w] = np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), 200):
            some = texts[start:start + 200]
            latin = ["<|" not in t and _is_latin(t) for t in some]
            split = [_PIECE.findall(t.lower()) if easy else t.split(" ") for t, easy in zip(some, latin, strict=True)]
            if len(self.known) > CACHE_WORDS:
                self.known.clear()
            self._learn_pieces(list(set().union(*compress(split, latin)).difference(self.known)))
            self._learn_words(list(set().union(*compress(split, map(not_, latin))).difference(self.known)))
            for words in split:
                yield b"".join(map(self.known.__getitem__, words))


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@cache
def _encoder(vocabulary: str) -> WordEncoder:
    """One encoder for all tasks of a Python process, so that later ones find most pieces known."""
    return WordEncoder(vocabulary)


def pieces(docs: DataFrame, vocabulary_path: str, length: int = LENGTH) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 for each piece of each document."""
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(vocabulary.value)
        for frame in frames:
            rows = []
            for doc, ids in zip(frame["doc_id"], encoder.encode([t or "" for t in frame["text"]]), strict=True):
                ids += b"\0\0\0\0"
                for k, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_rows(docs.select("doc_id", "text"), run, "piece int, start long, length long, ids_crc32 long")


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A bin number for each size: best fit on falling sizes, then exchanges until none helps or no fewer bins can do."""
    bins: list[list[int]] = []
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free space
    free_sizes = 0  # bit s is set if some bin has s free
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = free_sizes >> size
        space = size + (fits & -fits).bit_length() - 1 if fits else capacity
        if fits:
            b = room[space].pop()
            if not room[space]:
                free_sizes &= ~(1 << space)
        else:
            b = len(bins)
            bins.append([])
        bins[b].append(i)
        room[space - size].append(b)
        free_sizes |= 1 << (space - size)
    least, used, changed = fewest_bins(sizes, capacity), len(bins), True
    while changed and used > least:
        changed, open_bins = False, _OpenBins(bins, sizes, capacity)
        while used > least and (low := open_bins.take_emptiest()) is not None:
            while bins[low] and open_bins.fill_from(low):
                changed = True
            used -= not bins[low]
    out = np.empty(len(sizes), dtype=np.int64)
    for b, items in enumerate(bins):
        out[items] = b
    return out


def fewest_bins(sizes: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below.

    For each size up to half a bin: pieces over half a bin need one each, and
    pieces from that size on fit only beside those that leave room for it.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    above = lambda v: np.append(np.cumsum(v[::-1])[::-1], 0)  # sums from each size on
    n, total = above(counts), above(counts * np.arange(capacity + 1))
    small = np.arange(capacity // 2 + 1)
    half = capacity // 2 + 1
    free = (n[half] - n[capacity - small + 1]) * capacity - (total[half] - total[capacity - small + 1])  # beside pieces that leave room
    rest = np.maximum(total[small] - total[half] - free, 0)
    return int((n[half] + -(-rest // capacity)).max())


class _OpenBins:
    """The bins with free space, found by the size of a piece that they hold.

    ``reach[s]`` is the largest size that some bin can take in place of a piece
    of size ``s`` (for 0, of none), so the best exchange with any bin is found
    without a visit to each.
    """

    def __init__(self, bins: list[list[int]], sizes: np.ndarray, capacity: int) -> None:
        self.bins, self.sizes, self.capacity = bins, sizes.tolist(), capacity
        self.heaps: list[list[tuple[int, int, int]]] = [[] for _ in range(capacity + 1)]  # -space, bin, its version
        self.reach, self.version = np.full(capacity + 1, -1), [0] * len(bins)
        for b, items in enumerate(bins):
            if items:
                self._add(b)

    def _held(self, b: int) -> set[int]:
        return {0, *(self.sizes[i] for i in self.bins[b])}

    def _add(self, b: int) -> None:
        space = self.capacity - sum(self.sizes[i] for i in self.bins[b])
        if space:
            for s in self._held(b):
                heappush(self.heaps[s], (-space, b, self.version[b]))
                self.reach[s] = max(self.reach[s], s + space)

    def _remove(self, b: int) -> None:
        self.version[b] += 1
        for s in self._held(b):
            heap = self.heaps[s]
            while heap and self.version[heap[0][1]] != heap[0][2]:
                heappop(heap)
            self.reach[s] = s - heap[0][0] if heap else -1

    def take_emptiest(self) -> int | None:
        """The emptiest open bin, which is open no more."""
        if not self.heaps[0]:
            return None
        b = self.heaps[0][0][1]
        self._remove(b)
        return b

    def fill_from(self, low: int) -> bool:
        """Give one or two pieces of ``low`` to an open bin, for at most one smaller piece, so that most tokens move.

        No open bin is emptier than ``low``, so each exchange raises the
        squared fill, and exchanges come to an end.
        """
        by_size = {self.sizes[i]: i for i in self.bins[low]}
        pairs = {self.sizes[i] + self.sizes[j]: (i, j) for i, j in combinations(self._two_of_each(low), 2)}
        give = pairs | {s: (i,) for s, i in by_size.items()}
        sizes = np.fromiter(give, np.int64, len(give))
        back = np.searchsorted(np.maximum.accumulate(self.reach), sizes)  # the smallest piece that makes room
        best = int(np.argmax(sizes - back))
        size, out_size = int(sizes[best]), int(back[best])
        if size <= out_size:
            return False
        high = self.heaps[out_size][0][1]
        self._remove(high)
        out = [next(i for i in self.bins[high] if self.sizes[i] == out_size)] if out_size else []
        self.bins[low] = [i for i in self.bins[low] if i not in give[size]] + out
        self.bins[high] = [i for i in self.bins[high] if i not in out] + list(give[size])
        self._add(high)
        return True

    def _two_of_each(self, b: int) -> list[int]:
        """The pieces of a bin without third and further ones of a size, which make no new pair."""
        seen = Counter()
        kept = []
        for i in self.bins[b]:
            seen[self.sizes[i]] += 1
            if seen[self.sizes[i]] <= 2:
                kept.append(i)
        return kept


def _bins(packed: DataFrame) -> int:
    return packed.where("offset = 0").count()


def pack_documents(docs: DataFrame, vocabulary_path: str, length: int = LENGTH) -> DataFrame:
    """The pieces with the sequence_id and offset that packing gives them."""
    columns = ["row", "doc_id", "piece", "start", "length", "ids_crc32"]
    todo = materialize(pieces(docs, vocabulary_path, length).withColumns({
        "row": F.monotonically_increasing_id(), "doc_id": F.col("doc_id").cast("string")}), "pieces")  # ids as text: pandas rounds them beside nulls
    form = "row long, doc_id string, piece int, start long, length long, ids_crc32 long, bin long, offset long, fill long"

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop(columns="group").sort_values("row", ignore_index=True)
        local = pack(frame["length"].to_numpy(), length)
        order = np.argsort(local, kind="stable")
        frame, local = frame.iloc[order].copy(), local[order]
        by = frame["length"].groupby(local)
        frame["offset"], frame["fill"] = by.cumsum() - frame["length"], by.transform("sum")
        frame["bin"] = frame["row"].groupby(local).transform("min")  # a piece is in one bin only, so its row names the bin
        return frame

    done, before, turn = None, None, 0
    while True:
        groups = max(1, -(-todo.count() // GROUP_PIECES))
        packed = materialize(todo.select(*columns, F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(groups)).alias("group"))
                             .groupBy("group").applyInPandas(run, form), "packed")
        if before is not None and _bins(packed) >= before:  # no gain: the bins of the last turn stay
            done = done.union(todo)
            break
        if groups == 1:
            done = packed if done is None else done.union(packed)
            break
        full = F.col("fill") >= length * 0.98
        done = packed.where(full) if done is None else done.union(packed.where(full))
        todo = packed.where(~full)
        before, turn = _bins(todo), turn + 1
    return done.select(F.col("doc_id").cast("long").alias("doc_id"), "piece", "start", "length", "ids_crc32", F.col("bin").alias("sequence_id"), "offset")
