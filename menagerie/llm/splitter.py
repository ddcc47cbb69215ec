"""The byte-level BPE pre-tokenizer, implemented as a small deterministic transducer.

It consumes characters and emits bytes, plus a marker for each special token and at the end of
each match of this pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

The state buffers the few characters that cannot be assigned to a piece without lookahead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from enum import Enum
from functools import cache
from typing import NamedTuple

# Markers emitted in addition to the byte values 0 to 255.
BOUNDARY, SPECIAL = 256, 257
# End-of-text sentinel, consumed after the last character.
END = ""

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


class CharClass(Enum):
    """The pattern's character classes. Each value is a representative character."""

    LETTER = "a"
    NUMBER = "1"
    OTHER = "!"
    SPACE = "\n"


class SplitState(NamedTuple):
    """A partial special token match, the buffered characters, and the current run's class."""

    special: str = ""
    held: str = ""
    run: CharClass | None = None


class Splitter:
    """Transducer for a set of special tokens. Uses ``pre_tokenize`` to classify characters."""

    def __init__(
        self, special_tokens: Iterable[str], pre_tokenize: Callable[[str], list]
    ) -> None:
        self._specials = set(special_tokens)
        self._openings = {
            token[:size] for token in self._specials for size in range(1, len(token))
        }
        self._pre_tokenize = pre_tokenize
        self.kind = cache(self._kind)

    def step(self, state: SplitState, char: str) -> tuple[SplitState, list[int]]:
        """Consume one character and return the next state and the emitted bytes and markers."""
        output: list[int] = []
        pending = state.special + char
        buffered = state.held
        run_class = state.run
        while pending and (char == END or pending not in self._openings):
            if pending in self._specials:
                self._split(buffered, run_class, END, output)
                return SplitState(), [*output, SPECIAL]
            buffered, run_class = self._split(buffered, run_class, pending[0], output)
            pending = pending[1:]
        if char == END:
            buffered, run_class = self._split(buffered, run_class, END, output)
        return SplitState(pending, buffered, run_class), output

    def _kind(self, char: str) -> CharClass | None:
        if char == END:
            return None
        return next(
            c for c in CharClass if len(self._pre_tokenize(c.value + char)) == 1
        )

    def _split(
        self, buffered: str, run_class: CharClass | None, char: str, output: list[int]
    ) -> tuple[str, CharClass | None]:
        char_class = self.kind(char)
        candidate = buffered + char
        if buffered.startswith("'"):
            if candidate in CONTRACTIONS:
                output += candidate.encode()
                return "", None
            if char_class and any(
                suffix.startswith(candidate) for suffix in CONTRACTIONS
            ):
                return candidate, None
            output += b"'"
            state = "", CharClass.OTHER
            for replayed in (*buffered[1:], char):
                state = self._split(*state, replayed, output)
            return state
        if buffered and char_class is CharClass.SPACE:
            output += buffered.encode()
            return char, None
        if buffered:
            # Split the last whitespace character off its run, except at the end of the text.
            output += (
                [BOUNDARY, *buffered.encode()] if char_class else buffered.encode()
            )
            run_class = char_class if buffered == " " else None
        if char_class is None or char_class is not run_class:
            output.append(BOUNDARY)
            if char_class is CharClass.SPACE or char == "'":
                return char, None
        output += char.encode()
        return "", char_class
