"""Composition of a vocabulary acceptor, a one-edit transducer and the acceptor again.

The composed machine reads two words at once: in step until the edit, and in
step again after it. It accepts the pairs of words that differ by exactly one
inserted, deleted or replaced letter. All states of one depth are composed at
once, as arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ODD = np.random.default_rng(11).integers(1, 2 ** 63, 3, dtype=np.uint64) | np.uint64(1)


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items with so many parts each: the item of every part, and the part's place in its item."""
    item = np.repeat(np.arange(len(counts)), counts)
    return item, np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)


@dataclass
class Acceptor:
    """The minimal deterministic acceptor of a sorted vocabulary, with one initial state per group of words.

    The steps of state s are those from ``first[s]`` to ``first[s + 1]``, by letter. ``skipped``
    tells how many of the words accepted from s sort before those of the step, so the numbers
    along a path add up to the place of its word.
    """

    first: np.ndarray
    letter: np.ndarray
    target: np.ndarray
    skipped: np.ndarray
    final: np.ndarray
    initial: np.ndarray
    begins: np.ndarray


def acceptor(letters: np.ndarray, sizes: np.ndarray, group: np.ndarray) -> Acceptor:
    """Build the acceptor of words sorted by group and letters, none twice in a group.

    States that accept the same endings are one state. They are told by a
    64-bit digest of their endings, built from the ends of the words backwards.
    """
    start = np.cumsum(sizes) - sizes
    opens = np.r_[True, group[1:] != group[:-1]][:len(group)]
    begins = np.flatnonzero(opens)
    # The words that still go on, the node of each, and per depth: first word, parent and letter of each node.
    words, node = np.arange(len(sizes)), np.cumsum(opens) - 1
    levels = [(begins, np.zeros(len(begins), np.int64), np.zeros(len(begins), np.int64))]
    depth = 0
    while True:
        on = sizes[words] > depth
        words, node = words[on], node[on]
        if not len(words):
            break
        letter = letters[start[words] + depth].astype(np.int64)
        new = np.r_[True, (node[1:] != node[:-1]) | (letter[1:] != letter[:-1])]
        levels.append((words[new], node[new], letter[new]))
        node = np.cumsum(new) - 1
        depth += 1

    base = np.cumsum([0, *[len(first) for first, _, _ in levels]])
    digest = np.zeros(base[-1], np.uint64)
    for d in reversed(range(len(levels))):
        first = levels[d][0]
        own = np.where(sizes[first] == d, _ODD[0], np.uint64(1))
        if d + 1 < len(levels):
            _, parent, letter = levels[d + 1]
            step = (digest[base[d + 1]:base[d + 2]] ^ letter.astype(np.uint64) * _ODD[1]) * _ODD[2]
            step ^= step >> np.uint64(31)
            step *= _ODD[1]
            at = np.flatnonzero(np.r_[True, parent[1:] != parent[:-1]])
            own[parent[at]] += np.add.reduceat(step ^ step >> np.uint64(29), at)
        digest[base[d]:base[d + 1]] = own
    _, sample, state = np.unique(digest, return_index=True, return_inverse=True)

    every = np.concatenate([first for first, _, _ in levels])
    parents = np.concatenate([parent + base[max(0, d - 1)] for d, (_, parent, _) in enumerate(levels)])[base[1]:]
    degree = np.bincount(parents, minlength=base[-1])
    edge = np.cumsum(degree) - degree
    source, place = spread(degree[sample])
    child = edge[sample][source] + place + base[1]
    depths = np.repeat(np.arange(len(levels)), np.diff(base))
    return Acceptor(
        first=np.r_[0, np.cumsum(degree[sample])], letter=np.concatenate([x for _, _, x in levels])[child],
        target=state[child], skipped=every[child] - every[sample[source]],
        final=sizes[every[sample]] == depths[sample], initial=state[:base[1]], begins=begins)


class _Steps:
    """Steps between composed states: source and target places, and the words that each side skips."""

    def __init__(self, source, target, left, right):
        order = np.argsort(source, kind="stable")
        self.source, self.target, self.left, self.right = (x[order] for x in (source, target, left, right))

    def only(self, kept: np.ndarray) -> _Steps:
        return _Steps(self.source[kept], self.target[kept], self.left[kept], self.right[kept])

    def take(self, at: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Follow all steps from the places ``at``, reached with the word numbers left and right."""
        low = np.searchsorted(self.source, at)
        item, place = spread(np.searchsorted(self.source, at, "right") - low)
        step = low[item] + place
        return self.target[step], left[item] + self.left[step], right[item] + self.right[step]


def one_edit_pairs(a: Acceptor) -> tuple[np.ndarray, np.ndarray]:
    """The places of all pairs of words of one group that differ by exactly one edit, each pair once."""
    n, letters = len(a.final), int(a.letter.max(initial=0)) + 1
    degree = np.diff(a.first)
    source = np.repeat(np.arange(n), degree)
    keys = source * letters + a.letter

    # A composed state is (edited, left state, right state) as one number; before the edit both sides agree.
    def number(edited, left, right):
        return (edited * n + left) * n + right

    layers = []
    codes = np.unique(number(0, a.initial, a.initial))
    while len(codes):
        # The right word has one letter more: it reads that letter while the left one waits.
        before = np.flatnonzero(codes < n * n)
        which, place = spread(degree[codes[before] % n])
        step = a.first[codes[before] % n][which] + place
        waits = number(1, source[step], a.target[step])
        here = np.unique(np.r_[codes, waits])
        if layers:
            # Steps of the layer before lead to numbers; their places are known only now.
            arriving = layers[-1][2]
            arriving.target = np.searchsorted(here, arriving.target)
        within = _Steps(np.searchsorted(here, codes[before])[which], np.searchsorted(here, waits),
                        np.zeros(len(step), np.int64), a.skipped[step])
        # Both words read the same letter.
        left, right, edited = here // n % n, here % n, here // (n * n)
        which, place = spread(degree[left])
        one = a.first[left][which] + place
        wanted = right[which] * letters + a.letter[one]
        other = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1) if len(keys) else wanted
        met = keys[other] == wanted if len(keys) else np.zeros(0, bool)
        which, one, other = which[met], one[met], other[met]
        same = number(edited[which], a.target[one], a.target[other])
        # The words differ in this letter.
        open_ = np.flatnonzero(edited == 0)
        item, place = spread(degree[left[open_]])
        lower = a.first[left[open_]][item] + place
        again, later = spread(a.first[left[open_] + 1][item] - lower - 1)
        upper = lower[again] + 1 + later
        lower, item = lower[again], item[again]
        replaced = number(1, a.target[lower], a.target[upper])
        codes = np.unique(np.r_[same, replaced])
        onward = _Steps(np.r_[which, open_[item]], np.r_[same, replaced],
                        np.r_[a.skipped[one], a.skipped[lower]], np.r_[a.skipped[other], a.skipped[upper]])
        layers.append((here, within, onward, (edited == 1) & a.final[left] & a.final[right]))

    # Only states that lead to an accepted pair are followed.
    useful = np.zeros(0, bool)
    for i in reversed(range(len(layers))):
        here, within, onward, accepts = layers[i]
        onward = onward.only(useful[onward.target])
        useful = accepts.copy()
        useful[onward.source] = True
        within = within.only(useful[within.target])
        useful[within.source] = True
        layers[i] = (here, within, onward, accepts)

    found = [(np.zeros(0, np.int64),) * 2]
    state = number(0, a.initial, a.initial)
    left = right = a.begins
    at = np.searchsorted(layers[0][0], state) if layers else state
    for _, within, onward, accepts in layers:
        at, left, right = (np.r_[x, y] for x, y in zip((at, left, right), within.take(at, left, right)))
        done = accepts[at]
        found.append((left[done], right[done]))
        at, left, right = onward.take(at, left, right)
    left, right = (np.concatenate(side) for side in zip(*found))
    # A letter put into a run of the same letter is found at each place of the run.
    size = int(right.max(initial=0)) + 1
    pairs = np.unique(left * size + right)
    return pairs // size, pairs % size
