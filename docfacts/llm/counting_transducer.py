"""A BPE vocabulary as a deterministic transducer from bytes to token counts.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own
text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A word can therefore be scanned
left to right while tracking *items*: partially matched tokens that may follow the preceding token.
A state is the set of active items, each with its preceding token count relative to the running total.
Every byte completes exactly one token, and its transition emits the delta to that total.

A real vocabulary has too many states to enumerate, so transitions are compiled lazily.
"""

from bisect import bisect_left
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa

from docfacts.llm.batches import ID_TYPE, to_flat_buffer
from docfacts.llm.byte_bpe import ByteBpe

START = 0

# The transducer is reset between batches once it has cached more than this many states and items.
MAX_COMPILED = 600_000

_SLOT_BITS = 22


class CountingTransducer:
    """Token-counting transducer with a vectorized ``step``. Token sets are bitmasks over the tokens in byte order."""

    def __init__(self, vocabulary: ByteBpe):
        tokens = vocabulary.tokens
        merges = vocabulary.merges.tolist()
        self._made_by = {
            tokens[merged]: (rank, tokens[right])
            for rank, (_, right, merged) in enumerate(merges)
        }
        token_ranks = np.full(len(tokens), -1)
        token_ranks[vocabulary.merges[:, 2]] = ranks = np.arange(len(merges))
        if (
            len(self._made_by) < len(merges)
            or (token_ranks[vocabulary.merges[:, :2]] >= ranks[:, None]).any()
        ):
            raise ValueError(
                "every token must come from one merge, of tokens that were made before it"
            )

        self._merges_of = defaultdict(list)
        self._merges_towards = defaultdict(list)
        for rank, (left, right, _) in enumerate(merges):
            self._merges_of[tokens[left]].append((rank, tokens[right]))
            self._merges_towards[tokens[left], tokens[right][0]].append(
                (rank, tokens[right])
            )
        # A token that is not the encoding of its own text is unreachable.
        regular_tokens = sorted(set(tokens) - {b"", *vocabulary.specials})
        sizes = np.diff(
            to_flat_buffer(
                vocabulary.merge(pa.array(regular_tokens, pa.large_binary()))
            )[1]
        )
        self._sorted = [
            token
            for token, size in zip(regular_tokens, sizes)
            if size == ID_TYPE.itemsize
        ]
        self._starting_with = cache(self._starting_with)
        self._forget()

    def trim(self) -> None:
        """Reset the caches if they exceed ``MAX_COMPILED``. State ids must not be reused after this call."""
        if len(self._states) + len(self._moves) > MAX_COMPILED:
            self._forget()

    def step(
        self, states: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the token count delta for each state and input byte."""
        keys = states << 8 | data
        slots = (keys * 0x9E3779B1 & 0xFFFFFFFF) >> (32 - _SLOT_BITS)
        arcs = self._arcs[slots]
        misses = np.flatnonzero(arcs >> 32 != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            arcs[misses] = np.array(
                [self._compile(key) for key in new_keys.tolist()], np.int64
            )[inverse]
            self._arcs[slots[misses]] = arcs[misses]
        return arcs >> 9 & 0x7FFFFF, (arcs & 0x1FF) - 256

    def _forget(self) -> None:
        # A state is a flat tuple of alternating items and preceding token counts. An item with no bytes
        # consumed is stored as its preceding token; any other as (bytes consumed, candidate token bitmask).
        self._states = [(b"", 0)]
        self._numbers = {self._states[START]: START}
        self._moves = {}
        # Direct-mapped cache: each slot packs the key, target and delta of the last transition hashed to it.
        self._arcs = np.full(2**_SLOT_BITS, -1, np.int64)

    def _compile(self, key: int) -> int:
        state, byte = self._states[key >> 8], key & 0xFF
        active_items = []
        for item, n_preceding in zip(state[::2], state[1::2]):
            if (move := self._moves.get((item, byte))) is None:
                move = self._moves[item, byte] = self._move(item, byte)
            if move[0]:
                active_items += move[0], n_preceding
            if move[1]:
                completed_token, delta = move[1], n_preceding + 1
        active_items[1::2] = [n_preceding - delta for n_preceding in active_items[1::2]]
        target = (*active_items, completed_token, 0)
        target_id = self._numbers.setdefault(target, len(self._states))
        if target_id == len(self._states):
            self._states.append(target)
        return key << 32 | target_id << 9 | delta + 256

    def _move(
        self, item: bytes | tuple[bytes, int], byte: int
    ) -> tuple[tuple | None, bytes | None]:
        """Advance an item by one byte. Return the next item, if still active, and the completed token, if any."""
        is_new = isinstance(item, bytes)
        prefix = (b"" if is_new else item[0]) + bytes([byte])
        start = bisect_left(self._sorted, prefix)
        end = bisect_left(
            self._sorted, True, start, key=lambda token: not token.startswith(prefix)
        )
        if is_new:
            allowed = ~self._barred_after(item, byte, start)
        else:
            allowed = item[1] >> start - bisect_left(self._sorted, item[0])
        allowed &= (1 << end - start) - 1
        is_complete = bool(allowed & 1) and self._sorted[start] == prefix
        allowed -= is_complete
        return (prefix, allowed) if allowed else None, (
            self._sorted[start] if is_complete else None
        )

    def _barred_after(self, token: bytes, byte: int, start: int) -> int:
        """Return a bitmask of tokens that begin with ``byte`` and would merge across the end of ``token``.

        Bit 0 corresponds to index ``start`` of the sorted tokens.
        """
        disallowed = 0
        suffix = token
        rank_limit = len(self._made_by)
        while suffix:
            for rank, right in self._merges_towards.get((suffix, byte), ()):
                if rank < rank_limit:
                    disallowed |= (
                        self._starting_with(right, rank)
                        << bisect_left(self._sorted, right) - start
                    )
            rank_limit, suffix = self._made_by.get(suffix, (0, b""))
        return disallowed

    def _starting_with(self, prefix: bytes, min_rank: int) -> int:
        """Return a bitmask of tokens whose first subtoken is ``prefix`` just before merge ``min_rank`` is applied.

        Bit 0 corresponds to the position of ``prefix`` in the sorted tokens.
        """
        start = bisect_left(self._sorted, prefix)
        mask = int(self._sorted[start : start + 1] == [prefix])
        for rank, right in self._merges_of.get(prefix, ()):
            if rank >= min_rank:
                mask |= (
                    self._starting_with(prefix + right, 0)
                    << bisect_left(self._sorted, prefix + right) - start
                )
        return mask
