"""A byte-level BPE tokenizer compiled into a deterministic transducer that counts tokens.

A token sequence is the encoding of its bytes if and only if no merge would join two adjacent tokens
(Berglund and van der Merwe, 2023). A state therefore only tracks its *candidates*: each suffix of
the text that may still extend to a token, the token before that suffix, and the count at that point
relative to the current count. An arc (transition) carries the net change in token count for its
character: tokens added minus tokens retracted.

The state space is finite but far larger than what a corpus visits, so arcs are compiled lazily
on first use.
"""

from __future__ import annotations

import json
import math
from array import array

import numpy as np
from tokenizers import Tokenizer

from menagerie.llm.splitter import (
    BOUNDARY,
    END,
    SPECIAL,
    CharClass,
    SplitState,
    Splitter,
)

START_STATE = 0
# End-of-text symbol. All other symbols are Unicode code points.
END_SYMBOL = 0x110000

_SYMBOL_BITS = 21
_COUNT_BITS = 16
_SLOT_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Below this many active ranges, vectorization costs more than it saves.
_FEW_RUNS = 24
_NO_TOKEN = -1
_EMPTY = 0
_INITIAL_MERGE_STATE = (_EMPTY, _NO_TOKEN, 0)


class CountingTransducer:
    """A state machine combining the pre-tokenizer and BPE merges of a ``tokenizers`` file."""

    def __init__(self, tokenizer_path: str) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_path)
        config = json.loads(tokenizer.to_str())
        _require_plain_byte_level(config)
        specials = [token["content"] for token in config["added_tokens"]]
        self._splitter = Splitter(specials, tokenizer.pre_tokenizer.pre_tokenize_str)
        self._merges = _MergeTrie(config["model"]["merges"])
        self.forget()

    def forget(self) -> None:
        """Clear all compiled arcs. This invalidates previously returned state ids."""
        self._split_states, self._states = _IdMap(), _IdMap()
        split_id = self._split_states.number(SplitState())
        self._states.number(array("i", (split_id, *_INITIAL_MERGE_STATE)).tobytes())
        self._split_arcs: dict[tuple[int, int], tuple[int, list[int]]] = {}
        self.arcs: dict[int, int] = {}
        self._slot_keys, self._slot_arcs = np.full((2, 1 << _SLOT_BITS), -1)

    def resets(self, symbols: np.ndarray) -> np.ndarray:
        """Return the positions after which the state is the same as if the text started there."""
        blanks = (
            np.flatnonzero((symbols[1:] == ord(" ")) | (symbols[1:] == ord("\n"))) + 1
        )
        preceding = symbols[blanks - 1]
        classes = {
            s: self._splitter.kind(_symbol_to_char(s))
            for s in np.unique(preceding).tolist()
        }
        is_reset = symbols == END_SYMBOL
        is_reset[blanks] = ~np.isin(
            preceding, [s for s in classes if classes[s] is CharClass.SPACE]
        )
        return np.flatnonzero(is_reset)

    def run(
        self,
        symbols: np.ndarray,
        states: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each symbol range from its entry state and return the exit states and counts."""
        order = np.argsort(starts - ends)
        states = states[order]
        starts = starts[order]
        ends = ends[order]
        counts = np.zeros(len(order), np.int64)
        neg_lengths = starts - ends
        step = 0
        while (n_active := neg_lengths.searchsorted(-step)) >= _FEW_RUNS:
            arcs = self._look_up(
                states[:n_active] << _SYMBOL_BITS
                | symbols[step:].take(starts[:n_active])
            )
            states[:n_active] = arcs >> _COUNT_BITS
            counts[:n_active] += arcs.astype(np.int16)
            step += 1
        for i in range(n_active):
            state, arcs = int(states[i]), array("q")
            for symbol in symbols[starts[i] + step : ends[i]].tolist():
                arcs.append(self._arc(state << _SYMBOL_BITS | symbol))
                state = arcs[-1] >> _COUNT_BITS
            states[i] = state
            counts[i] += np.asarray(arcs).astype(np.int16).sum()
        inverse_order = np.argsort(order)
        return states[inverse_order], counts[inverse_order]

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up a batch of keys through a direct-mapped cache in front of ``arcs``."""

        def hash_to_slots(keys: np.ndarray) -> np.ndarray:
            return (keys.view(np.uint64) * _HASH_MULTIPLIER >> 64 - _SLOT_BITS).view(
                np.int64
            )

        slots = hash_to_slots(keys)
        arcs = self._slot_arcs.take(slots)
        misses = np.flatnonzero(self._slot_keys.take(slots) != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            new_arcs = np.array([self._arc(key) for key in new_keys.tolist()])
            arcs[misses] = new_arcs[inverse]
            slots, indices = np.unique(hash_to_slots(new_keys), return_index=True)
            self._slot_keys[slots], self._slot_arcs[slots] = (
                new_keys[indices],
                new_arcs[indices],
            )
        return arcs

    def _arc(self, key: int) -> int:
        """Return the packed (next state, count) arc for a packed (state, symbol) key."""
        if key not in self.arcs:
            self.arcs[key] = self._compile(*divmod(key, 1 << _SYMBOL_BITS))
        return self.arcs[key]

    def _compile(self, state: int, symbol: int) -> int:
        split_id, *candidates = array("i", self._states.items[state])
        if (split_id, symbol) not in self._split_arcs:
            split_state = self._split_states.items[split_id]
            next_split_state, output = self._splitter.step(
                split_state, _symbol_to_char(symbol)
            )
            self._split_arcs[split_id, symbol] = (
                self._split_states.number(next_split_state),
                output,
            )
        split_id, output = self._split_arcs[split_id, symbol]
        count = 0
        for value in output:
            if value < BOUNDARY:
                candidates, delta = self._merges.advance(candidates, value)
            else:
                candidates = _INITIAL_MERGE_STATE
                delta = value == SPECIAL
            count += delta
        next_state = self._states.number(array("i", (split_id, *candidates)).tobytes())
        return next_state << _COUNT_BITS | count % (1 << _COUNT_BITS)


class _MergeTrie:
    """The vocabulary as a byte trie. Tokens are identified by their node ids."""

    def __init__(self, merges: list[list[str]]) -> None:
        self._children: dict[int, int] = {}
        self._ranks: dict[tuple[int, int], int] = {}
        # Maps each token to its (merge rank, left, right). Single bytes rank before all merges.
        self._origins = {
            self._node([byte]): (-1, _NO_TOKEN, _NO_TOKEN) for byte in range(256)
        }
        alphabet = _byte_alphabet()
        for rank, pair in enumerate(merges):
            left_bytes, right_bytes = (
                [alphabet[char] for char in part] for part in pair
            )
            left = self._node(left_bytes)
            right = self._node(right_bytes)
            if {left, right} <= self._origins.keys() and self._stay_apart(left, right):
                self._origins[self._node(right_bytes, left)] = rank, left, right
                self._ranks[left, right] = rank
        self._growing = {edge >> 8 for edge in self._children}

    def advance(self, candidates: list[int], byte: int) -> tuple[list[int], int]:
        """Consume one byte of a piece and return the new candidates and the token count delta."""
        extended = []
        for suffix, prev, rel_count in zip(
            candidates[::3], candidates[1::3], candidates[2::3]
        ):
            node = self._children.get(suffix << 8 | byte)
            if node in self._origins and (
                prev == _NO_TOKEN or self._stay_apart(prev, node)
            ):
                last_token, delta = node, rel_count + 1
            if node in self._growing:
                extended += node, prev, rel_count
        extended[2::3] = [rel_count - delta for rel_count in extended[2::3]]
        return [*extended, _EMPTY, last_token, 0], delta

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether no merge crosses the boundary between two tokens.

        This includes merges between the subtokens on either side of the boundary that would
        apply before those subtokens are merged into their parents.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_end = self._origins[left]
            right_rank, right_start, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank >= 0:
                # Merges of equal rank apply left to right.
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False

    def _node(self, path: list[int], node: int = _EMPTY) -> int:
        for byte in path:
            node = self._children.setdefault(node << 8 | byte, len(self._children) + 1)
        return node


class _IdMap:
    """Assigns sequential ids, starting at 0, to distinct items."""

    def __init__(self) -> None:
        self.items: list = []
        self._numbers: dict = {}

    def number(self, item: object) -> int:
        """Return the item's id, assigning the next one if the item is new."""
        item_id = self._numbers.setdefault(item, len(self.items))
        if item_id == len(self.items):
            self.items.append(item)
        return item_id


def _symbol_to_char(symbol: int) -> str:
    return END if symbol == END_SYMBOL else chr(symbol)


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes are unchanged; others use U+0100 and up."""
    escaped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return {
        chr(256 + escaped.index(byte) if byte in escaped else byte): byte
        for byte in range(256)
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    tokens = config["added_tokens"]
    specials = [token["content"] for token in tokens]
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space") or not pre_tokenizer.get("use_regex"),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
        *(
            token[option]
            for token in tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(
            tok.split() != [tok] or sum(tok in other for other in specials) > 1
            for tok in specials
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")
