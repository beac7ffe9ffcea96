"""Static range asymmetric numeral systems (rANS; Duda, 2013) with interleaved states (Giesen, 2014).

Symbol ``i`` of a block is assigned to lane ``i mod lanes``. Each lane has a 64-bit state, and all lanes share one
stream of 32-bit words, so one vectorized operation advances every lane. An encoded block consists of the final
states followed by the words.
"""

import functools
from dataclasses import dataclass

import numpy as np

PRECISION = 20
MAX_LANES = 2048

_STATE_LOWER_BOUND = 1 << 31


@dataclass(frozen=True)
class FrequencyTable:
    """Symbol frequencies, normalized to sum to 2 ** ``PRECISION``."""

    frequencies: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize ``counts`` (not all zero) so that every observed symbol has a frequency of at least one."""
        free_slots = (1 << PRECISION) - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(
                f"A table holds at most {1 << PRECISION} different symbols"
            )
        frequencies = (counts > 0) + counts * free_slots // counts.sum()
        frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
        return cls(frequencies)

    @functools.cached_property
    def _starts(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies

    @functools.cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype=np.uint32), self.frequencies
        )

    def encode(self, symbols: np.ndarray) -> bytes:
        """Encode ``symbols`` as one block, in reverse so that they decode in their original order."""
        num_lanes = _lane_count(len(symbols))
        states = np.full(num_lanes, _STATE_LOWER_BOUND, "<i8")
        words = []
        frequencies = self.frequencies[symbols]
        starts = self._starts[symbols]
        for offset in reversed(range(0, len(symbols), num_lanes)):
            frequency = frequencies[offset : offset + num_lanes]
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(state >> (63 - PRECISION) >= frequency)
            words.append(state[renorm_lanes].astype("<u4").tobytes())
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << PRECISION)
                + remainder
                + starts[offset : offset + num_lanes]
            )
        return b"".join([states.tobytes(), *reversed(words)])

    def decode(self, block: bytes, num_symbols: int) -> np.ndarray:
        """Decode a block containing ``num_symbols`` symbols."""
        num_lanes = _lane_count(num_symbols)
        states = np.frombuffer(block, "<i8", num_lanes).copy()
        words = np.frombuffer(block, "<u4", offset=8 * num_lanes)
        symbols = np.empty(num_symbols, "<u4")
        words_read = 0
        for offset in range(0, num_symbols, num_lanes):
            state = states[: num_symbols - offset]
            slot = state & ((1 << PRECISION) - 1)
            symbols[offset : offset + num_lanes] = symbol = self._symbol_of_slot.take(
                slot
            )
            state[:] = (
                self.frequencies.take(symbol) * (state >> PRECISION)
                + slot
                - self._starts.take(symbol)
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        if words_read != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError("The block was not encoded with this table and length")
        return symbols


def _lane_count(num_symbols: int) -> int:
    """Choose the number of lanes so that storing their states adds about 1% overhead."""
    return min(max(num_symbols // 512, 1), MAX_LANES)
