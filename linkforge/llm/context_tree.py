"""Context-tree weighting over bytes, in numpy.

A byte is eight binary decisions.  Each context, that is the bytes before a
position up to some depth, has a Krichevsky-Trofimov estimate for every decision.
The weight of a context's own estimate against those of its longer contexts
follows from how well each would have coded the training data.  A context without
data gives both outcomes the same chance.

A sequence of bytes is a number: the next byte is lowest, above it comes its context
with the oldest byte lowest.  A decision's number has the bits decided before it,
behind a leading 1, above the context.  Dropping the lowest byte so gives the decision
in the next shorter context, and contexts that end alike lie together.  A part of the
tree can therefore be weighed without the others.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LOG_TWO = np.log(2.0)


class Contexts(NamedTuple):
    """Decisions in contexts of one length, sorted by number.

    ``cost`` is the log-probability that a context and its longer ones give all data
    seen, and ``share`` the weight of its own estimate.
    """

    numbers: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    cost: np.ndarray
    share: np.ndarray


class Estimate(NamedTuple):
    """What the contexts met so far add to the chance of a 1, and the weight left for longer ones."""

    added: np.ndarray
    left: np.ndarray


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive values."""
    above = x + 8
    rest = 1 / (12 * above) - 1 / (360 * above**3) + 1 / (1260 * above**5)
    shifted = np.log(x)
    for step in range(1, 8):
        shifted += np.log(x + step)
    return (above - 0.5) * np.log(above) - above + 0.5 * np.log(2 * np.pi) + rest - shifted


def coding_cost(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that the Krichevsky-Trofimov estimate gives all data seen."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def decisions(grams: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the eight decisions of each sequence, the first bit first, and their outcomes."""
    bits, following = np.arange(8)[:, None], grams & 255 | 256
    return following >> (8 - bits) << 8 * depth | grams >> 8, following >> (7 - bits) & 1


def sum_up(numbers: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Different numbers, sorted, and the sums of their values."""
    order = np.argsort(numbers, kind="stable")
    numbers = numbers[order]
    firsts = np.flatnonzero(np.diff(numbers, prepend=-1))
    return [numbers[firsts], *(np.add.reduceat(v[order], firsts) if len(firsts) else v for v in values)]


def weigh(numbers: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> Contexts:
    """Contexts that have longer ones, whose costs add up to ``below``."""
    cost = coding_cost(zeros, ones)
    total = np.logaddexp(cost, below) - LOG_TWO
    return Contexts(numbers, zeros, ones, total, np.exp(cost - LOG_TWO - total))


def weigh_tree(grams: np.ndarray, counts: np.ndarray, depth: int, least: int = 0) -> list[Contexts]:
    """Contexts of ``least`` to ``depth`` bytes, the shortest first, from how often each sequence occurs."""
    numbers, outcomes = decisions(grams, depth)
    numbers, zeros, ones = sum_up(numbers.ravel(), (counts * (1 - outcomes)).ravel(), (counts * outcomes).ravel())
    cost = coding_cost(zeros, ones)
    tree = [Contexts(numbers, zeros, ones, cost, np.ones_like(cost))]
    for _ in range(depth - least):
        longer = tree[-1]
        tree.append(weigh(*sum_up(longer.numbers >> 8, longer.zeros, longer.ones, longer.cost)))
    return tree[::-1]


def meet(before: Estimate, contexts: Contexts, numbers: np.ndarray) -> Estimate:
    """Take in the contexts of the next length; decisions they lack stay as they are."""
    if not len(contexts.numbers):
        return before
    at = np.minimum(np.searchsorted(contexts.numbers, numbers), len(contexts.numbers) - 1)
    chance = (contexts.ones + 0.5) / (contexts.zeros + contexts.ones + 1)
    share = np.where(contexts.numbers[at] == numbers, contexts.share[at], 0)
    return Estimate(before.added + before.left * share * chance[at], before.left * (1 - share))


def log_chances(grams: np.ndarray, tree: list[Contexts], depth: int, start: Estimate | None = None) -> np.ndarray:
    """Log10-probability of each sequence's last byte after the others.

    ``start`` has what contexts shorter than those of ``tree`` gave, for every 256 times
    the bits decided before plus the last byte of the context.
    """
    numbers, outcomes = decisions(grams, depth)
    met = Estimate(np.zeros(numbers.shape), np.ones(numbers.shape)) if start is None else Estimate(*(x[numbers >> 8 * (depth - 1)] for x in start))
    for drop, contexts in zip(range(len(tree) - 1, -1, -1), tree, strict=True):
        met = meet(met, contexts, numbers >> 8 * drop)
    one = met.added + met.left / 2
    return np.log10(np.where(outcomes == 1, one, 1 - one)).sum(axis=0)
