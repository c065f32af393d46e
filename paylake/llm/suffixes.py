"""Suffix order by linear grouping, and the repeated passages of some byte strings that it shows.

Sorting the suffixes of each byte would take one step of Python for each.  So the strings are
first cut into phrases where their content says so (prefix-free parsing: each phrase runs to
the end of the mark that begins the next).  No phrase is a prefix of another, and so the order
of the phrase sequences is that of the bytes.  The phrases are the letters that are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from paylake.llm.hashing import mixed, random_table

MARK = 8
EVERY = 48
_ODD = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    inverse = pow(_ODD, -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.full(size, x, np.uint64)) for x in (_ODD, inverse))


class Bytes:
    """Hashes of any run of ``data`` from sums over its beginning."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(1 << max(len(data), 1).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(random_table(256, 8)[data] * up[: len(data)], out=self.sums[1:])

    def runs(self, begin: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mixed((self.sums[begin + length] - self.sums[begin]) * self.down[begin]
                     + np.asarray(length).astype(np.uint64))


def suffix_order(letters: Sequence[int]) -> list[int]:
    """The beginnings of all suffixes in ascending order; the last letter must be the only smallest one.

    Suffixes are grouped by their longest Lyndon prefix.  Groups are visited from the greatest down.  Each member
    points to the nearest suffix before it that is in a lower group, and lengthens that one's prefix by its own:
    such suffixes move to a new group just above the one they leave.  Then one ascending pass
    emits the suffixes: each one places those whose prefix ends where it begins.
    """
    n = len(letters)
    members: list[list[int]] = [[] for _ in range(max(letters) + 1)]
    for i, letter in enumerate(letters):
        members[letter].append(i)
    group = list(letters)
    lower = list(range(-1, len(members) - 1))
    upper = list(range(1, len(members) + 1))
    smaller, done = [-1] * n, bytearray(n)
    visited = []
    now = len(members) - 1
    while now >= 0:
        inside = [i for i in members[now] if group[i] == now]
        members[now] = inside
        visited.append(now)
        repeats: dict[int, int] = {}
        for i in inside:
            j = i - 1
            while j >= 0 and done[j]:
                j = smaller[j]
            smaller[i] = j
            done[i] = 1
            if j >= 0:
                repeats[j] = repeats.get(j, 0) + 1
        # a prefix lengthened more often is greater, so it moves first
        alike: dict[int, list[int]] = {}
        for j, times in repeats.items():
            alike.setdefault(times, []).append(j)
        for times in sorted(alike, reverse=True):
            fresh: dict[int, int] = {}
            for j in alike[times]:
                old = group[j]
                new = fresh.get(old)
                if new is None:
                    new = fresh[old] = len(members)
                    above = upper[old]
                    members.append([])
                    lower.append(old)
                    upper.append(above)
                    lower[above] = upper[old] = new
                members[new].append(j)
                group[j] = new
        now = lower[now]

    free, at = [0] * len(members), 0
    for g in reversed(visited):
        free[g] = at
        at += len(members[g])
    order = [0] * n
    order[0] = n - 1
    placed = bytearray(n)
    placed[n - 1] = 1
    for k in range(n):
        j = order[k] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            order[free[g]] = j
            free[g] += 1
            placed[j] = 1
            j = smaller[j]
    return order


def _least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of values[first + 1 : last + 1]; without a limit where first == last."""
    levels = [values]
    while 2 << (len(levels) - 1) <= len(values):
        half = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    out = np.full(len(first), np.iinfo(values.dtype).max, values.dtype)
    size = last - first
    level = np.frexp(size.astype(np.float64))[1] - 1
    for k, least in enumerate(levels):
        here = np.flatnonzero(level == k)
        out[here] = np.minimum(least[first[here] + 1], least[last[here] + 1 - (1 << k)])
    return out


def repeated_passages(data: np.ndarray, offsets: np.ndarray, length: int, every: int = EVERY) -> np.ndarray:
    """For each byte of the strings that ``offsets`` cut from ``data``: do the ``length`` bytes from it occur again?

    Passages lie inside one string; where fewer bytes are left the answer is no.
    """
    repeated = np.zeros(len(data), bool)
    known = Bytes(data)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    place = np.arange(len(data))
    starts = np.flatnonzero(ends - place >= length)
    if len(starts) < 2:
        return repeated
    marks = np.flatnonzero(ends - place >= MARK)
    marks = marks[known.runs(marks, MARK) % np.uint64(every) == 0]

    # a passage is the bytes before its first mark, then a sequence of phrases
    following = np.searchsorted(marks, starts)
    mark = np.append(marks, len(data))[following]
    bare = mark + MARK > starts + length
    before = np.where(bare, length, mark - starts)
    rank = np.zeros(len(starts), np.int64)
    shared = np.zeros(1, np.int32)
    if len(marks):
        stop = np.append(marks[1:] + MARK, len(data))
        final = stop > ends[marks]
        stop = np.minimum(stop, ends[marks])
        raw = data.tobytes()
        phrases = [raw[a:b] for a, b in zip(marks.tolist(), stop.tolist(), strict=True)]
        letter = {phrase: k for k, phrase in enumerate(sorted(set(phrases)), 2)}
        # letter 1 follows each string's last phrase, letter 0 ends all
        slot = np.arange(len(marks)) + np.cumsum(final) - final
        letters = np.ones(len(marks) + int(final.sum()) + 1, np.int64)
        letters[slot] = [letter[p] for p in phrases]
        letters[-1] = 0
        order = np.array(suffix_order(letters.tolist()))
        mark_at = np.full(len(letters), -1)
        mark_at[slot] = np.arange(len(marks))
        order = mark_at[order]
        order = order[order >= 0]
        rank_of = np.empty(len(marks), np.int64)
        rank_of[order] = np.arange(len(marks))
        rank = np.where(bare, 0, rank_of[np.minimum(following, len(marks) - 1)])

        # bytes that each phrase sequence shares with the one before it in the order, up to a passage
        a, b = marks[order[:-1]], marks[order[1:]]
        most = np.minimum(np.minimum(ends[a] - a, ends[b] - b), length)
        same = np.zeros(len(a), np.int64)
        for step in 1 << np.arange(length.bit_length() - 1, -1, -1):
            fits = np.flatnonzero(same + step <= most)
            x, y = a[fits] + same[fits], b[fits] + same[fits]
            same[fits[known.runs(x, step) == known.runs(y, step)]] += step
        shared = np.concatenate([[0], same]).astype(np.int32)

    lead = known.runs(starts, before)
    bits = np.uint64(int(len(marks)).bit_length())
    ordered = np.argsort((lead >> bits << bits) | rank.astype(np.uint64))
    left, right = ordered[:-1], ordered[1:]
    near = np.flatnonzero(lead[left] == lead[right])
    left, right = left[near], right[near]
    equal = _least_between(shared, rank[left], rank[right]) >= length - before[left]
    repeated[starts[left[equal]]] = True
    repeated[starts[right[equal]]] = True
    return repeated
