"""Fuzzy matching of words against a lexicon by edit distance.

A Levenshtein automaton is intersected with the lexicon's trie. Each state is the set of reachable
trie nodes with their minimum edit distances. States are built lazily and cached, so after warm-up
each character costs one dictionary lookup.
"""

from collections.abc import Iterable
from functools import reduce
from operator import getitem
from typing import NamedTuple

_MAX_STATES = 50_000
_UNREACHABLE_DISTANCE = 99

# Maps (trie node, character needed to complete a transposition or "") to the minimum edit distance.
_EditState = dict[tuple[int, str], int]


class Match(NamedTuple):
    """A term and its edit distance in insertions, deletions, substitutions and transpositions."""

    edits: int
    term: str


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance allowed for a term.

    Short terms must match exactly, since almost any edit turns them into another word.
    """
    return (len(term) >= 4) + (len(term) >= 9)


class FuzzyLexicon:
    """A lexicon that matches words to terms within each term's `allowed_edits`."""

    def __init__(self, terms: Iterable[str]):
        self._children: list[dict[str, int]] = [{}]
        self._budgets = [0]
        self._terms: dict[int, str] = {}
        for term in terms:
            self._insert(term)
        self._states: dict[frozenset, _State] = {}
        self._start = None

    def match(self, word: str) -> Match | None:
        """Return the closest match by edit distance, if any, breaking ties by term sort order."""
        if self._start is None or len(self._states) > _MAX_STATES:
            self._states, reach = {}, {}
            self._enter(reach, 0, 0)
            self._start = self._state(reach)
        return reduce(getitem, word, self._start).match

    def after(self, state: "_State", char: str) -> "_State":
        """Return the next state after consuming `char`."""
        reach: _EditState = {}
        for (node, pending_char), edits in state.reach:
            if pending_char:
                if pending_char == char:
                    self._enter(reach, node, edits)
                continue
            self._enter(reach, node, edits + 1)
            for expected, child in self._children[node].items():
                self._enter(reach, child, edits + (expected != char))
                transposed_node = self._children[child].get(char)
                if transposed_node and edits < self._budgets[transposed_node]:
                    reach[transposed_node, expected] = edits + 1
        return self._state(reach)

    def _insert(self, term: str) -> None:
        path = [0]
        for char in term:
            path.append(self._children[path[-1]].setdefault(char, len(self._children)))
            if path[-1] == len(self._children):
                self._children.append({})
                self._budgets.append(0)
        for node in path:
            self._budgets[node] = max(self._budgets[node], allowed_edits(term))
        self._terms[path[-1]] = term

    def _enter(self, reach: _EditState, node: int, edits: int) -> None:
        """Add a node and the descendants reachable by deletions to `reach`, within edit budgets."""
        if edits <= self._budgets[node] and edits < reach.get(
            (node, ""), _UNREACHABLE_DISTANCE
        ):
            reach[node, ""] = edits
            if edits < self._budgets[node]:
                for child in self._children[node].values():
                    self._enter(reach, child, edits + 1)

    def _state(self, reach: _EditState) -> "_State":
        key = frozenset(reach.items())
        if key not in self._states:
            candidates = (
                Match(edits, self._terms[node])
                for (node, pending_char), edits in key
                if node in self._terms and not pending_char
            )
            matches = (
                match
                for match in candidates
                if match.edits <= allowed_edits(match.term)
            )
            self._states[key] = _State(self, key, min(matches, default=None))
        return self._states[key]


class _State(dict):
    """An automaton state that lazily maps each character to the next state."""

    def __init__(self, lexicon: FuzzyLexicon, reach: frozenset, match: Match | None):
        super().__init__()
        self._lexicon = lexicon
        self.reach = reach
        self.match = match

    def __missing__(self, char: str) -> "_State":
        self[char] = next_state = self._lexicon.after(self, char)
        return next_state
