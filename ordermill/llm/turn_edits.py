"""The cheapest edits that give a conversation the roles ``(s?(ua)+)?``: system, then user and assistant in turn.

A turn is one symbol: its role and its fault. One turn is a matrix of costs between the states that
the edited conversation may be in, and equal turns in a row are a power of it in the (min, +) semiring. Powers
of two and the edits chosen within them are cached, so a long run costs a few look-ups.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby

import numpy as np

#: Initials of the roles that may be kept; any other role comes last.
ROLES = "sua"
OTHER = len(ROLES)
OK, BLANK, DUPLICATE, TRUNCATED = range(4)
DELETE, REROLE, INSERT, LEFT_TRUNCATED = 4, 3, 3, 3

# States: nothing yet, after a system turn, after a user turn, after an assistant turn (the first and last may end a conversation).
#: The state after an inserted or re-roled turn; its role is the user's or the assistant's, as the state tells.
NEXT = (2, 2, 3, 2)
#: The state after a kept turn of each role; None where it can't be kept.
KEPT = ((1, None, None, None), (2, 2, None, 2), (None, None, 3, None), (None,) * 4)
_NEVER = 1 << 40
#: Longest cached run, as a power of two.
_LONGEST = 12

_inserts = np.full((4, 4), _NEVER)
_inserts[range(4), NEXT] = INSERT
_inserts[range(4), range(4)] = 0


def symbol(role: int, fault: int) -> int:
    return 4 * role + fault


def _then(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cheapest way through ``a`` and then ``b``."""
    return np.min(a[:, :, None] + b[None], axis=1)


_inserts = _then(_then(_inserts, _inserts), _inserts)
#: Cost of the inserts that end a conversation in each state.
_END = tuple(int(c) for c in np.minimum(_inserts[:, 0], _inserts[:, 3]))


def _options(turn: int, state: int) -> list[tuple[str, int, int]]:
    """Edits of one turn by letter: letter, cost, and the state after it."""
    role, fault = divmod(turn, 4)
    options = [("D", DELETE, state)]
    if fault in (OK, TRUNCATED):
        left = LEFT_TRUNCATED if fault == TRUNCATED else 0
        if KEPT[role][state] is not None:
            options.append(("K", left, KEPT[role][state]))
        options.append(("R", REROLE + left, NEXT[state]))
    return options


@lru_cache(None)
def _power(turn: int, k: int) -> np.ndarray:
    """Costs of 2**k equal turns, with inserts before each."""
    if k:
        return _then(_power(turn, k - 1), _power(turn, k - 1))
    costs = np.full((4, 4), _NEVER)
    for state in range(4):
        for _, cost, after in _options(turn, state):
            costs[state, after] = min(cost, costs[state, after])
    return _then(_inserts, costs)


@lru_cache(1 << 14)
def _before(turn: int, k: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs to come from each state before 2**k turns, given those after them: above the least, and the least."""
    costs = np.min(_power(turn, k) + np.array(after), axis=1)
    least = int(costs.min())
    return tuple(int(c) - least for c in costs), least


@lru_cache(1 << 12)
def _edits(turn: int, k: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The first in ASCII order of the cheapest edits of 2**k turns, and the state after them."""
    if k:
        first, state = _edits(turn, k - 1, state, _before(turn, k - 1, after)[0])
        second, state = _edits(turn, k - 1, state, after)
        return first + second, state
    costs, least = _before(turn, 0, after)
    letters = ""
    while True:
        options = [(letter, cost + after[to], to) for letter, cost, to in _options(turn, state)]
        options.append(("I", INSERT + costs[NEXT[state]] + least, NEXT[state]))
        letter, state = min((letter, to) for letter, cost, to in options if cost == costs[state] + least)
        letters += letter
        if letter != "I":
            return letters, state


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters (Delete, Insert, Keep, Rerole) of the cheapest edits of a conversation, given a symbol for each turn.

    Of equally cheap edits those whose letters come first in ASCII order are taken.
    """
    blocks: list[tuple[int, int]] = []
    for turn, run in groupby(turns):
        n = sum(1 for _ in run)
        blocks += [(turn, _LONGEST)] * (n >> _LONGEST)
        blocks += [(turn, k) for k in range(_LONGEST) if n >> k & 1]
    after, total, afters = _END, 0, []
    for turn, k in reversed(blocks):
        afters.append(after)
        after, least = _before(turn, k, after)
        total += least
    total += after[0]
    state, letters = 0, []
    for turn, k in blocks:
        chosen, state = _edits(turn, k, state, afters.pop())
        letters.append(chosen)
    return total, "".join(letters) + "I" * (_END[state] // INSERT)
