"""Unigram segmentation of text into pieces with log scores, by Viterbi over a double-array trie.

The best segmentation of a word is found position by position: the best score
of a prefix is the best sum of an earlier prefix's score and that of a piece
which ends here. All words of a batch advance together in numpy, and the pieces
that start at a position are read from the trie, two arrays in which the child
of node n for byte b is ``base[n] + b`` if ``check`` there names n.

White space is marked as in SentencePiece: a space becomes U+2581, one stands
before the text, and characters without a piece are spelt as bytes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np

SPACE = "▁"
MARK = SPACE.encode()
#: Stands for a U+2581 that the text itself holds.
LITERAL = b""
#: What a byte piece costs more than the rarest piece, so that bytes are a last resort.
BYTE_PENALTY = 10.0
#: Distinct words whose pieces are remembered; beyond it the memory starts afresh.
REMEMBERED = 150_000
#: Slots of the trie searched at a time for a free place.
SEARCHED = 1024
#: Words segmented together.
TOGETHER = 4_096
#: Bytes up to which a word is segmented together with others; longer ones go alone.
TOGETHER_BYTES = 128
_CHUNK = re.compile(rb"\n| *[^ \n]+| +")


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: the text of each id (None for control ids), its log score, and the ids of the 256 bytes."""

    texts: tuple[str | None, ...]
    scores: np.ndarray
    byte_ids: np.ndarray


class DoubleArrayTrie:
    """Maps byte strings to ids; built breadth first, each node's children at the first offset where all fit."""

    def __init__(self, keys: dict[bytes, int]) -> None:
        size = 1 << 12
        self.base, self.check, self.value = (np.full(size, -1, dtype=np.int32) for _ in range(3))
        self.check[0] = 0
        items = sorted(keys.items())
        self._full = 1  # no slot below is free
        waiting = [(0, 0, 0, len(items))]
        while waiting:
            node, depth, low, high = waiting.pop()
            if low < high and len(items[low][0]) == depth:
                self.value[node] = items[low][1]
                low += 1
            if low == high:
                continue
            starts = [i for i in range(low, high) if i == low or items[i][0][depth] != items[i - 1][0][depth]]
            octets = np.array([items[i][0][depth] for i in starts])
            base = self._room_for(octets)
            self.base[node] = base
            self.check[base + octets] = node
            for i, j, b in zip(starts, [*starts[1:], high], octets.tolist()):
                waiting.append((base + b, depth + 1, i, j))

    def _room_for(self, octets: np.ndarray) -> int:
        """The first base whose slots for all ``octets`` are free, found among many candidates at a time."""
        at = self._full
        while True:
            if at + 2 * SEARCHED > len(self.check):
                self._grow()
            free = np.flatnonzero(self.check[at : at + SEARCHED] < 0) + at
            if at == self._full and len(free) < SEARCHED // 16:
                self._full = at + SEARCHED  # nearly full: the few slots left are given up
            bases = free - octets[0]
            bases = bases[bases > 0]
            fits = (self.check[bases[:, None] + octets] < 0).all(axis=1)
            if fits.any():
                return int(bases[np.argmax(fits)])
            at += SEARCHED

    def _grow(self) -> None:
        more = np.full(len(self.check), -1, dtype=np.int32)
        self.base, self.check, self.value = (np.concatenate([x, more]) for x in (self.base, self.check, self.value))

    def step(self, nodes: np.ndarray, octets: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` for ``octets``, or -1."""
        base = self.base[nodes]
        to = np.where(base >= 0, base + octets, 0)
        return np.where((base >= 0) & (self.check[to] == nodes) & (to > 0), to, -1)


class UnigramCodec:
    """Encodes texts to piece ids and back."""

    def __init__(self, pieces: Pieces) -> None:
        self._pieces = pieces
        byte_set = set(pieces.byte_ids.tolist())
        keys = {t.encode(): i for i, t in enumerate(pieces.texts) if t is not None and i not in byte_set}
        self._trie = DoubleArrayTrie(keys)
        self._longest = max(map(len, keys), default=1)
        self._byte_score = float(pieces.scores[list(keys.values())].min() if keys else 0.0) - BYTE_PENALTY
        # A text can be cut before spaces and around line feeds only if no piece crosses such a place.
        self._cuts = not any(MARK in k.lstrip(MARK) or b"\n" in k for k in keys)
        # A mark in the text itself is spelt as bytes, so that it is not read back as a space.
        self._literal = pieces.byte_ids[list(MARK)].astype("<i4").tobytes()
        self._known: dict[bytes, bytes] = {}
        self._lists = [x.tolist() for x in (self._trie.base, self._trie.check, self._trie.value)]
        self._octets = [(t or "").replace(SPACE, " ").encode() for t in pieces.texts]
        for octet, i in enumerate(pieces.byte_ids.tolist()):
            self._octets[i] = bytes((octet,))

    def _segment(self, words: list[bytes]) -> list[bytes]:
        """The best pieces of each word; words of similar length come together."""
        lengths = np.array([len(w) for w in words])
        width = int(lengths.max())
        octets = np.frombuffer(b"".join([w.ljust(width, b"\0") for w in words]), dtype=np.uint8).reshape(-1, width)
        octets = octets.astype(np.int32)
        n = len(words)
        best = np.full((width + 1, n), -np.inf)
        best[0] = 0
        back, piece = (np.zeros((width + 1, n), dtype=np.int32) for _ in range(2))
        for start in range(width):
            here = best[start]
            # One byte by itself, allowed wherever the text is not finished.
            score = here + self._byte_score
            better = (score > best[start + 1]) & (start < lengths)
            best[start + 1][better] = score[better]
            back[start + 1][better], piece[start + 1][better] = start, self._pieces.byte_ids[octets[better, start]]
            row = np.flatnonzero((start < lengths) & ((octets[:, start] & 0xC0) != 0x80))
            node = np.zeros(len(row), dtype=np.int32)
            for end in range(start + 1, min(width, start + self._longest) + 1):
                node = self._trie.step(node, octets[row, end - 1])
                alive = (node >= 0) & (end <= lengths[row])
                row, node = row[alive], node[alive]
                if not len(row):
                    break
                found = self._trie.value[node]
                ends = found >= 0
                at, ids = row[ends], found[ends]
                score = here[at] + self._pieces.scores[ids]
                better = score > best[end, at]
                at, ids = at[better], ids[better]
                best[end, at], back[end, at], piece[end, at] = score[better], start, ids
        return self._trace(lengths, back, piece)

    @staticmethod
    def _trace(lengths: np.ndarray, back: np.ndarray, piece: np.ndarray) -> list[bytes]:
        """Walks back from each word's end, all words at once, and returns their piece ids in order."""
        place, rows = lengths.copy(), np.arange(len(lengths))
        owners, ids = [], []
        while len(rows):
            at = place[rows]
            owners.append(rows)
            ids.append(piece[at, rows])
            place[rows] = back[at, rows]
            rows = rows[place[rows] > 0]
        owner, found = np.concatenate(owners)[::-1], np.concatenate(ids)[::-1]
        order = np.argsort(owner, kind="stable")
        joined = found[order].astype("<i4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(lengths)))).tolist()
        return [joined[a:b] for a, b in zip([0, *ends], ends)]

    def _segment_alone(self, word: bytes) -> bytes:
        """The best pieces of one word of any length, in linear time."""
        base, check, value = self._lists
        scores, byte_ids = self._pieces.scores, self._pieces.byte_ids
        best, back, piece = [0.0] + [-np.inf] * len(word), [0] * (len(word) + 1), [0] * (len(word) + 1)
        for start, octet in enumerate(word):
            here = best[start]
            if here + self._byte_score > best[start + 1]:
                best[start + 1], back[start + 1], piece[start + 1] = here + self._byte_score, start, byte_ids[octet]
            if octet & 0xC0 == 0x80:
                continue
            node, end = 0, start
            while end < len(word) and base[node] >= 0 and check[to := base[node] + word[end]] == node:
                node, end = to, end + 1
                if value[node] >= 0 and here + scores[value[node]] > best[end]:
                    best[end], back[end], piece[end] = here + scores[value[node]], start, value[node]
        ids, at = [], len(word)
        while at:
            ids.append(piece[at])
            at = back[at]
        return np.array(ids[::-1], dtype="<i4").tobytes()

    def _learn(self, chunks: set[bytes]) -> None:
        new = [c for c in chunks if c not in self._known]
        if len(self._known) + len(new) > REMEMBERED:
            self._known.clear()
            new = list(chunks)
        words = sorted(((c.replace(b" ", MARK), c) for c in new), key=lambda pair: len(pair[0]))
        short = sum(len(w) <= TOGETHER_BYTES for w, _ in words)
        for at in range(0, short, TOGETHER):
            marked, names = zip(*words[at : min(at + TOGETHER, short)])
            self._known.update(zip(names, self._segment(list(marked))))
        self._known.update((name, self._segment_alone(w)) for w, name in words[short:])

    def _chunks(self, text: bytes) -> list[bytes]:
        """The text in parts that no piece crosses."""
        return _CHUNK.findall(text) if self._cuts else [text] * bool(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of the best segmentation of each text; an empty text has none."""
        split: list[list[bytes]] = []
        for text in texts:
            first, *others = text.encode("utf-8").split(MARK)
            chunks = self._chunks(b" " + first) if text else []
            for other in others:
                chunks += [LITERAL, *self._chunks(other)]
            split.append(chunks)
        self._learn(set(chain.from_iterable(split)) - {LITERAL})
        self._known[LITERAL] = self._literal
        return [np.frombuffer(b"".join([self._known[c] for c in chunks]), dtype="<i4") for chunks in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``: marks turned back into spaces, byte pieces joined and read as UTF-8."""
        return b"".join(map(self._octets.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]
