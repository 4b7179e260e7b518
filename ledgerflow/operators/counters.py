"""Request counters that halve, folded over many tasks.

Successes, failures and the time of successes are counted in the order of
requests, and all three are halved whenever a count reaches 128. The result
depends on where each halving falls, so a sum will not do. Instead, a stretch of
requests is described by what it does to any counters it may start from; these
descriptions are small, and applying them one after the other gives the same as
going through all requests.

The two counts decide where the halvings fall, and lie below 128 after a while. So a description has the
first ``HEAD`` requests as they are, and then an effect for each pair of counts.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# The functions run on executors that need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Counters halve once either count has this bit set.
DECAY_BIT = 128
# Requests after which any counts of 31 bits lie below DECAY_BIT: 31 halvings, each after at most 255 requests.
HEAD = 8192
_NEVER = 2 ** 62


def advance(counters: list[int], ok: np.ndarray, elapsed: np.ndarray) -> list[int]:
    """Apply requests in order, from one halving to the next.

    Both counts stay below the decay bit for many requests, so running
    sums and a search for the next halving replace a step per request.
    """
    s, f, e = counters
    good, bad = np.cumsum(ok), np.cumsum(~ok)
    spent = np.cumsum(np.where(ok, elapsed, 0))
    at, until = 0, len(ok)
    while at < until:
        seen = [x[at - 1] if at else 0 for x in (good, bad, spent)]
        # The requests until a count has the bit set; none where it has it already.
        ends = [at if count & DECAY_BIT else int(np.searchsorted(
                    done, base + (DECAY_BIT - count) % (2 * DECAY_BIT)))
                for count, done, base in ((s, good, seen[0]), (f, bad, seen[1]))]
        last = min(*ends, until - 1)
        s, f, e = s + int(good[last] - seen[0]), f + int(bad[last] - seen[1]), e + int(spent[last] - seen[2])
        if s & DECAY_BIT or f & DECAY_BIT:
            s, f, e = s >> 1, f >> 1, e >> 1
        at = last + 1
    return [s, f, e]


class Effects(NamedTuple):
    """What requests do to each pair of counts below DECAY_BIT: the number of a row for each pair.

    A row is (successes, failures, time, carry, halvings): the counters at the end for a time of 0 at
    the start, the least starting time that adds one to it, and by how many bits more of it is shifted.
    """

    numbers: np.ndarray
    rows: np.ndarray


def effects(ok: np.ndarray, elapsed: np.ndarray) -> Effects:
    """Follow all pairs of counts through the requests at once; those that become alike go on as one."""
    size = len(ok)
    places = [np.flatnonzero(ok), np.flatnonzero(~ok)]
    seen = [np.r_[0, np.cumsum(ok)], np.r_[0, np.cumsum(~ok)], np.r_[0, np.cumsum(np.where(ok, elapsed, 0))]]
    numbers = np.arange(DECAY_BIT ** 2)
    # Per row: the two counts, the time, its carry, the halvings, and how many requests are done.
    rows = np.stack([numbers // DECAY_BIT, numbers % DECAY_BIT, *np.zeros((4, len(numbers)), np.int64)])
    rows[3] = 1
    turn = 0
    while (rows[5] < size).any():
        s, f, e, carry, halved, at = rows
        # The end of the request with which either count reaches the decay bit.
        ends = []
        for count, place, done in ((s, places[0], seen[0]), (f, places[1], seen[1])):
            wanted = done[at] + DECAY_BIT - 1 - count
            ends.append(np.where(wanted < len(place), np.r_[place, size][np.minimum(wanted, len(place))] + 1, size + 1))
        end = np.minimum(*ends)
        halves, end = end <= size, np.minimum(end, size)
        s, f, e = (x + done[end] - done[at] for x, done in zip((s, f, e), seen))
        more = np.where(halved > 60, _NEVER, np.minimum(carry + (1 << np.minimum(halved, 60)), _NEVER))
        carry = np.where(halves & (e % 2 == 0), more, carry)
        rows = np.stack([s >> halves, f >> halves, e >> halves, carry, np.minimum(halved + halves, 62), end])
        turn += 1
        # Rows become alike early on; later it is seldom worth looking.
        if turn % 64 == 0 or rows.shape[1] > 512:
            rows, same = np.unique(rows, axis=1, return_inverse=True)
            numbers = same.ravel()[numbers]
    return Effects(numbers.astype(np.int16), rows[:5].T.copy())


def describe(ok: np.ndarray, elapsed: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """A stretch of requests in four byte strings, for ``apply``: its head as it is, and the effects of the rest."""
    found = effects(ok[HEAD:], elapsed[HEAD:]) if len(ok) > HEAD else None
    return *plain(ok[:HEAD], elapsed[:HEAD])[:2], *((x.tobytes() for x in found) if found else (b"", b""))


def plain(ok: np.ndarray, elapsed: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """Requests as they are, for ``apply``."""
    return ok.tobytes(), elapsed.astype(np.int64).tobytes(), b"", b""


def apply(counters: list[int], described: tuple[bytes, bytes, bytes, bytes]) -> list[int]:
    """The counters after a described stretch of requests."""
    ok, elapsed, numbers, rows = described
    s, f, e = advance(counters, np.frombuffer(ok, bool), np.frombuffer(elapsed, np.int64))
    if numbers:
        number = np.frombuffer(numbers, np.int16)[s * DECAY_BIT + f]
        s, f, time, carry, halved = np.frombuffer(rows, np.int64).reshape(-1, 5)[number].tolist()
        e = time + (1 + (e - carry >> halved) if e >= carry else 0)
    return [s, f, e]
