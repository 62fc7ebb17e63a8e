"""Find the terms of a lexicon in text, misspelled ones included.

The terms form a trie. A word's Levenshtein automaton accepts everything within its edit
distance; walking both together visits only trie branches that the automaton can still
accept, so one walk compares a word with all terms.
"""

from __future__ import annotations

PUNCTUATION = " .,;:!?'\"()[]{}<>|/*#$%&+=-_~`’‘“”«»„¿¡…"
#: Terms with fewer letters are found only as they are spelled.
SHORTEST_FUZZY = 5
END = ""


class Levenshtein:
    """The automaton of all strings within ``most`` edits of ``word``. A state maps positions
    in the word to the fewest edits that reach them."""

    def __init__(self, word: str, most: int):
        self.word, self.most = word, most

    def _closed(self, state: dict[int, int]) -> dict[int, int]:
        for place in sorted(state):
            edits = state[place]
            while place < len(self.word) and edits < self.most:
                place, edits = place + 1, edits + 1
                if state.get(place, self.most + 1) <= edits:
                    break
                state[place] = edits
        return state

    def start(self) -> dict[int, int]:
        return self._closed({0: 0})

    def step(self, state: dict[int, int], letter: str) -> dict[int, int]:
        following: dict[int, int] = {}
        for place, edits in state.items():
            if place < len(self.word):
                cost = edits + (self.word[place] != letter)
                if cost <= self.most and cost < following.get(place + 1, self.most + 1):
                    following[place + 1] = cost
            if edits < self.most and edits + 1 < following.get(place, self.most + 1):
                following[place] = edits + 1
        return self._closed(following)

    def distance(self, state: dict[int, int]) -> int | None:
        return state.get(len(self.word))


class Lexicon(dict):
    """Maps a word as written to (term, edits), or to None if no term is near. Look words up
    with ``lexicon[word]``; answers are remembered, up to ``REMEMBERED`` words."""

    REMEMBERED = 300_000

    def __init__(self, terms: list[str]):
        super().__init__()
        self.terms, self.trie = frozenset(terms), {}
        self.heads, self.tails = set(), set()
        for term in terms:
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[END] = term
            if len(term) >= SHORTEST_FUZZY:  # one edit leaves one half of a term as it is
                half = len(term) // 2
                self.heads.add(term[:half])
                self.tails.add(term[half - len(term):] if len(term) % 2 == 0 else term[-half:])
        self.halves = sorted({len(part) for part in self.heads | self.tails})
        self.lengths = range(min(map(len, terms), default=0) - 1, max(map(len, terms), default=0) + 2)

    def __missing__(self, written: str) -> tuple[str, int] | None:
        if len(self) >= self.REMEMBERED:
            self.clear()
        found = self[written] = self.find(written.strip(PUNCTUATION).lower())
        return found

    def find(self, word: str) -> tuple[str, int] | None:
        """The nearest term within one edit, the first in order among equals."""
        if word in self.terms:
            return word, 0
        if len(word) < SHORTEST_FUZZY - 1 or len(word) not in self.lengths or not any(
                word[:half] in self.heads or word[-half:] in self.tails for half in self.halves):
            return None
        automaton = Levenshtein(word, 1)
        found, open_nodes = [], [(self.trie, automaton.start())]
        while open_nodes:
            node, state = open_nodes.pop()
            for letter, child in node.items():
                if letter == END:
                    edits = automaton.distance(state)
                    if edits is not None and len(child) >= SHORTEST_FUZZY:
                        found.append((edits, child))
                elif after := automaton.step(state, letter):
                    open_nodes.append((child, after))
        return min(found)[::-1] if found else None
