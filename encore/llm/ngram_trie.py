"""A compact, memory-mapped trie of byte n-grams with smoothed probabilities.

An n-gram is a number whose lowest byte is its last one. Level k holds the n-grams of k bytes in order,
so those that continue the same k-1 bytes stand side by side. Only their last bytes are stored; where
each group begins is a rising sequence, kept in Elias-Fano form. Logarithms of probabilities take one
byte each, a place in a table of the level's typical values.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np

BYTE = np.uint64(8)


def last_bytes(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & np.uint64((1 << 8 * count) - 1)


@dataclass
class RisingNumbers:
    """Elias-Fano: the low bits of each number are packed, the high bits are a bit vector in which number
    i sets bit i + its high part. `ranks` counts the set bits before each word of 64."""

    low: np.ndarray
    high: np.ndarray
    ranks: np.ndarray
    width: int

    @classmethod
    def of(cls, values: np.ndarray) -> RisingNumbers:
        width = max(0, int(values[-1] // len(values)).bit_length() - 1)
        low = (values[:, None] >> np.arange(width)) & 1
        bits = np.zeros(-(-(len(values) + (int(values[-1]) >> width) + 1) // 64) * 64, dtype=np.uint8)
        bits[(values >> width) + np.arange(len(values))] = 1
        ranks = np.cumsum(bits.reshape(-1, 64).sum(axis=1, dtype=np.int64))
        return cls(np.append(np.packbits(low.astype(np.uint8), bitorder="little"), np.zeros(8, np.uint8)),
                   np.packbits(bits), np.append(0, ranks[:-1]), width)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ranks, places, side="right") - 1
        bits = np.unpackbits(self.high.reshape(-1, 8)[word], axis=1)
        nth = places - self.ranks[word] + 1
        at = (bits.cumsum(axis=1, dtype=np.uint8) < nth[:, None]).sum(axis=1)
        value = (word * 64 + at - places) << self.width
        start = places * self.width
        for i in range(self.width):
            bit = start + i
            value |= ((self.low[bit >> 3] >> (bit & 7)) & 1).astype(np.int64) << i
        return value


def _quantised(logs: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One byte for each value, and the 256 values that the bytes stand for. They are typical of those `counted`; the
    others only lead to longer n-grams. Where some of these are 0, the last value is 0."""
    table = np.quantile(logs[counted] if counted.any() else logs, (np.arange(256) + 0.5) / 256)
    if (logs[~counted] == 0).any():
        table[-1] = 0
    middles = (table[1:] + table[:-1]) / 2
    return np.searchsorted(middles, logs).astype(np.uint8), table


def build_levels(grams: np.ndarray, counts: np.ndarray, order: int,
                 pairs: tuple[np.ndarray, np.ndarray] | None = None) -> dict[str, np.ndarray]:
    """The arrays of a trie for distinct n-grams of `order` bytes and how often each occurs.

    With `pairs`, the last two bytes of all n-grams and their counts, `grams` may be a part of them: all those
    with certain two bytes before the last. For these the trie gives what one of all n-grams would.

    Probabilities follow Witten and Bell: after a context seen c times with t different continuations,
    the next shorter context has the weight t / (c + t). The shortest gives each byte 1/256.
    """
    nodes, levels = [np.array([], dtype=np.uint64)] * (order + 2), {}
    given = [pairs if pairs and k <= 2 else (grams, counts) for k in range(order + 1)]
    for k in range(order, 0, -1):  # what continues n-grams must be there too, even if it never ends one
        nodes[k] = np.unique(np.concatenate([last_bytes(given[k][0], k), nodes[k + 1] >> BYTE]))
    shorter, shorter_nodes = np.array([1 / 256]), np.array([0], dtype=np.uint64)
    for k in range(1, order + 1):
        seen = np.bincount(np.searchsorted(nodes[k], last_bytes(given[k][0], k)), given[k][1], len(nodes[k]))
        group = np.searchsorted(shorter_nodes, nodes[k] >> BYTE)
        total = np.bincount(group, seen, len(shorter_nodes))
        kinds = np.bincount(group, seen > 0, len(shorter_nodes))
        back = np.divide(kinds, total + kinds, out=np.ones(len(kinds)), where=kinds > 0)
        less = shorter[np.searchsorted(shorter_nodes, last_bytes(nodes[k], k - 1))] if k > 1 else shorter[0]
        here = seen / np.maximum(total + kinds, 1)[group] + back[group] * less
        begins = RisingNumbers.of(np.searchsorted(group, np.arange(len(shorter_nodes) + 1)))
        levels[f"last{k}"] = last_bytes(nodes[k], 1).astype(np.uint8)
        levels[f"chance{k}"], levels[f"chances{k}"] = _quantised(np.log10(here), seen > 0)
        levels[f"back{k}"], levels[f"backs{k}"] = _quantised(np.log10(back), kinds > 0)
        levels |= {f"low{k}": begins.low, f"high{k}": begins.high, f"ranks{k}": begins.ranks, f"width{k}": np.array([begins.width])}
        shorter, shorter_nodes = here, nodes[k]
    return levels


def packed(levels: dict[str, np.ndarray]) -> bytes:
    """The arrays one after the other, behind a line that says where each one is."""
    at, places = 0, {}
    for name, array in levels.items():
        places[name] = (array.dtype.str, len(array), at)
        at += -(-array.nbytes // 8) * 8
    head = json.dumps(places).encode()
    return b"".join([head, b" " * (-(len(head) + 1) % 8), b"\n",
                     *[part for array in levels.values() for part in (array.tobytes(), bytes(-array.nbytes % 8))]])


def save(levels: dict[str, np.ndarray], path: str) -> None:
    with open(path, "wb") as file:
        file.write(packed(levels))


class Trie:
    """Reads a saved trie, which begins at byte `begin` of a file, without loading it; the processes of a machine
    share its pages."""

    def __init__(self, path: str, order: int, begin: int = 0):
        with open(path, "rb") as file:
            file.seek(begin)
            head = file.readline()
        data, places = np.memmap(path, mode="r"), json.loads(head)

        def array(name: str) -> np.ndarray:
            kind, length, at = places[name]
            start = begin + len(head) + at
            return data[start:start + length * np.dtype(kind).itemsize].view(kind)

        self.order = order
        self.levels = [None] + [
            (array(f"last{k}"), RisingNumbers(array(f"low{k}"), array(f"high{k}"), array(f"ranks{k}"), int(array(f"width{k}")[0])),
             array(f"chance{k}"), array(f"chances{k}"), array(f"back{k}"), array(f"backs{k}")) for k in range(1, order + 1)]

    def find(self, grams: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where the n-grams of `count` bytes, in rising order, are in their level and whether they are there;
        then the same for their contexts, the bytes but the last.

        The search goes down byte by byte, and finds each byte among those that continue the ones before.
        Neighbours mostly begin alike, so each different beginning is searched once.
        """
        node, found = np.zeros(len(grams), dtype=np.int64), np.ones(len(grams), dtype=bool)
        for k in range(1, count + 1):
            start = grams >> np.uint64(8 * (count - k))
            first = np.append(True, start[1:] != start[:-1])
            last, begins = self.levels[k][:2]
            byte, parent = (start[first] & np.uint64(255)).astype(np.uint8), node[first]
            low, end = begins[parent], begins[parent + 1]
            high = end
            while (low < high).any():
                middle = (low + high) >> 1
                less = (low < high) & (last[np.minimum(middle, len(last) - 1)] < byte)
                low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
            at = np.minimum(low, len(last) - 1)
            here = found[first] & (low < end) & (last[at] == byte)
            context, known, of = node, found, np.cumsum(first) - 1
            node, found = np.where(here, at, 0)[of], here[of]
        return node, found, context, known

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """log10 of the probability of each n-gram's last byte after the others: that of the longest ending
        in the trie, times the weights of shorter contexts for those that had to be given up."""
        result, left = np.zeros(len(grams)), np.arange(len(grams))
        for k in range(self.order, 0, -1):
            endings, place = np.unique(last_bytes(grams[left], k), return_inverse=True)
            if not len(left):
                return result
            _, _, chance, chances, back, backs = self.levels[k]
            node, found, context, known = self.find(endings, k)
            result[left] += np.where(found, chances[chance[node]], np.where(known, backs[back[context]], 0))[place]
            left = left[~found[place]]
        result[left] -= np.log10(256)
        return result
