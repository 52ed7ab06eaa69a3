"""Static range asymmetric numeral systems (rANS; Duda, 2013) with interleaved lanes (Giesen, 2014).

A block's symbols are assigned round-robin to ``LANES`` coders with 64-bit states, which share one stream of 32-bit
words. The final states are stored with the block, so it can be decoded independently given the frequency table.
Each step is vectorized across all lanes of multiple blocks.
"""

from dataclasses import dataclass

import numpy as np

from starsift.llm.arrays import lengths_to_offsets

PRECISION_BITS = 20
LANES = 32

_TOTAL_FREQUENCY = 1 << PRECISION_BITS
_MIN_STATE = 1 << 31
_WORD_BITS = 32


def build_frequency_table(counts: np.ndarray) -> np.ndarray:
    """Normalize counts to integer frequencies that sum to 2 ** PRECISION_BITS, keeping nonzero counts nonzero."""
    present = counts > 0
    if not 0 < present.sum() <= _TOTAL_FREQUENCY:
        raise ValueError(
            f"A frequency table needs 1 to {_TOTAL_FREQUENCY:,} distinct symbols."
        )
    frequencies = present + (
        counts * ((_TOTAL_FREQUENCY - present.sum()) / counts.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += _TOTAL_FREQUENCY - frequencies.sum()
    return frequencies


@dataclass(frozen=True)
class Block:
    """An encoded block of ``length`` symbols: the decoder's initial states and the words it reads, in order."""

    length: int
    states: np.ndarray
    words: np.ndarray


def encode(blocks: list[np.ndarray], frequencies: np.ndarray) -> list[Block]:
    """Encode each sequence of symbols as an independent block."""
    # Pad shorter blocks with a symbol of probability 1, which leaves the state unchanged.
    pad_symbol = len(frequencies)
    num_steps = -(-max(map(len, blocks)) // LANES)
    cum_frequencies = np.append(lengths_to_offsets(frequencies)[:-1], 0)
    frequencies = np.append(frequencies, _TOTAL_FREQUENCY)
    symbols = np.full((len(blocks), num_steps * LANES), pad_symbol, np.int32)
    for row, block in zip(symbols, blocks):
        row[: len(block)] = block
    symbols = symbols.reshape(len(blocks), num_steps, LANES)

    states = np.full((len(blocks), LANES), _MIN_STATE, np.int64)
    words = np.empty(symbols.shape, np.uint32)
    emit_mask = np.empty(symbols.shape, bool)
    for step in reversed(range(num_steps)):
        step_symbols = symbols[:, step].astype(np.intp)
        frequency = frequencies.take(step_symbols)
        needs_renorm = states >> (63 - PRECISION_BITS) >= frequency
        words[:, step], emit_mask[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(states >> needs_renorm * _WORD_BITS, frequency)
        states = (
            (quotient << PRECISION_BITS)
            + remainder
            + cum_frequencies.take(step_symbols)
        )
    return [
        Block(len(block), states[row], words[row][emit_mask[row]])
        for row, block in enumerate(blocks)
    ]


def decode(blocks: list[Block], frequencies: np.ndarray) -> list[np.ndarray]:
    """Decode blocks into symbols, using the frequency table they were encoded with."""
    cum_frequencies = lengths_to_offsets(frequencies)
    slot_to_symbol = np.repeat(
        np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies))),
        frequencies,
    )
    words = np.concatenate([*[block.words for block in blocks], np.zeros(1, np.uint32)])
    last_read = (
        lengths_to_offsets([len(block.words) for block in blocks])[:-1, None] - 1
    )
    states = np.stack([block.states for block in blocks]).astype(np.int64)

    num_steps = -(-max(block.length for block in blocks) // LANES)
    symbols = np.empty((len(blocks), num_steps, LANES), np.uint32)
    for step in range(num_steps):
        slots = states & (_TOTAL_FREQUENCY - 1)
        symbols[:, step] = step_symbols = slot_to_symbol.take(slots).astype(np.intp)
        states = (
            frequencies.take(step_symbols) * (states >> PRECISION_BITS)
            + slots
            - cum_frequencies.take(step_symbols)
        )
        needs_renorm = states < _MIN_STATE
        read_positions = last_read + np.cumsum(needs_renorm, axis=1)
        states = np.where(
            needs_renorm,
            states << _WORD_BITS | words.take(read_positions, mode="clip"),
            states,
        )
        last_read = read_positions[:, -1:]
    return [row.reshape(-1)[: block.length] for row, block in zip(symbols, blocks)]
