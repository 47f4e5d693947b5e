"""Compress token ids with an adaptive context-mixing range coder.

Ids are split into blocks. The model and coder are reset for each, so blocks decode independently
and corruption is limited to one block. This also allows vectorizing across blocks: each step
processes one id from every block, with one array lane per block.

Block layout (little-endian): a CRC-32 of the rest of the block; a CRC-32 of its ids, the id count
and the alphabet's size in bytes, as 32-bit integers; the alphabet (the distinct ids, delta-encoded
and deflated); and the coder's 32-bit words. A short block is padded before encoding.
"""

import struct
import zlib
from collections.abc import Sequence

import numpy as np

from quayside.llm.batches import lengths_to_offsets, concat_ranges
from quayside.llm.tokenizing import ID

MAX_BLOCK_IDS = 2**14

_HEADER = "<III"
# The coder renormalizes by one word whenever its range falls below this.
_MIN_RANGE = 2**30
# Weights are learned at 16-bit precision and mixed at 10. Order 0 always has a nonzero weight.
_MIX_BITS = 10
_SPARE_BITS = 6
_MAX_WEIGHT = np.int32(2**16 - 2**9)
_LEARNING_SHIFT = 5
_BAND_ROWS = 32
_PAIR_SLOTS = 2**12
_PAIR_MULTIPLIER = np.uint16(2531)
# Context bits: no order-1 prediction, no order-2 prediction, both agree, previous order-2 hit.
_MIXER_CONTEXTS = np.arange(16)
# Per-symbol state is stored contiguously so that each step needs only one memory fetch.
_ENTRY_DTYPE = np.dtype(
    {"names": ["below", "count", "follower"], "formats": ["u2"] * 3, "itemsize": 8}
)


class _ContextMixingModel:
    """A per-lane mixture of order-0, order-1 and order-2 predictions of the next symbol.

    Order 0 uses symbol frequencies, recomputed whenever the history doubles. Orders 1 and 2 predict
    the symbol that last followed the previous one or two symbols. Each prediction is weighted by
    its recent hit rate in the same mixer context, and order 0 gets the remaining weight.
    Symbols start at 1, as 0 means no prediction. Integer sums keep results platform-independent.
    """

    def __init__(self, n_symbols: np.ndarray, n_steps: int):
        n_lanes = len(n_symbols)
        lanes = np.arange(n_lanes)
        self.history = np.empty((n_steps, n_lanes), np.uint16)
        self._step = self._counted_to = 0
        self._symbol_base = lengths_to_offsets(n_symbols + 1)[:-1]
        self._guess_base = np.array([self._symbol_base] * 2, np.int32)
        self._pair_base = lanes * _PAIR_SLOTS
        self._situation_base = lanes * len(_MIXER_CONTEXTS) + [
            [0],
            [n_lanes * len(_MIXER_CONTEXTS)],
        ]
        self._symbols = concat_ranges(np.zeros_like(lanes), n_symbols + 1).astype(
            np.uint16
        )
        self._counts = (self._symbols > 0).astype(np.uint16)
        self._entries = np.zeros(len(self._symbols), _ENTRY_DTYPE)
        self._after_one = self._entries["follower"]
        self._after_two = np.zeros(n_lanes * _PAIR_SLOTS, np.uint16)
        has_prediction = np.array(
            [_MIXER_CONTEXTS & missing_bit == 0 for missing_bit in (1, 2)]
        )
        self._weights = np.tile(has_prediction * (_MAX_WEIGHT // 16), n_lanes).ravel()
        # Arrays that cover both order 1 and order 2 have one row per order.
        self._guesses = np.zeros((2, n_lanes), np.uint16)
        self._previous = np.zeros(n_lanes, np.uint16)
        self._was_right = np.zeros(n_lanes, bool)
        self._one_slot, self._two_slot = self._symbol_base, self._pair_base
        self._n_symbols = n_symbols.astype(np.int32)
        self._recount()

    def predict(self, range_size: np.ndarray) -> np.ndarray:
        """Mix the next-symbol predictions, and return the range per unit of probability mass."""
        missing = (self._guesses == 0).view(np.uint8)
        orders_agree = (self._guesses[0] == self._guesses[1]).view(np.uint8)
        context = self._was_right.view(np.uint8)
        for flag in (orders_agree, missing[1], missing[0]):
            context = context + context + flag
        self._situation = self._situation_base + context.astype(np.int64)
        self._trust = self._weights.take(self._situation)
        mix_weights = self._trust >> _SPARE_BITS
        self._unit = 2**_MIX_BITS - mix_weights[0] - mix_weights[1]
        self._masses = mix_weights * self._n_counted
        # float64 division is faster than integer division, and exact for values of up to 52 bits.
        return ((range_size >> _MIX_BITS).astype(np.float64) / self._divisor).astype(
            np.int64
        )

    def symbol_at(self, target: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains ``target``, a value below the total mass."""
        if self._by_count is None:
            self._by_count = np.repeat(self._symbols, self._counts)
        # Missing predictions have no mass, so they can all read the same entry.
        slots = self._guess_base * (self._guesses > 0) + self._guesses
        # A prediction's mass comes first in its symbol's interval. Subtracting it leaves order 0.
        mass_below = target - self._entries.take(slots)["below"] * self._unit
        order2_first = self._guesses[1] < self._guesses[0]
        mass_below[0] -= self._masses[1] * order2_first
        mass_below[1] -= self._masses[0] * ~order2_first
        mass_below = np.minimum(mass_below & ~(mass_below >> 31), self._masses)
        order0_target = target - mass_below[0] - mass_below[1]
        return self._by_count.take(
            self._count_base + (order0_target / self._unit).astype(np.int64)
        )

    def observe(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the observed symbol, and return its interval's start and width."""
        self._after_one[self._one_slot] = symbol
        self._one_slot = self._symbol_base + symbol
        entry = self._entries.take(self._one_slot)
        hits = self._guesses == symbol
        mass_below = self._masses * (self._guesses < symbol)
        hit_mass = self._masses * hits
        start = entry["below"] * self._unit + mass_below[0] + mass_below[1]
        width = entry["count"] * self._unit + hit_mass[0] + hit_mass[1]

        # If both predictions were correct, count the hit for order 2 only.
        hits[0] &= ~hits[1]
        weight_delta = (hits * _MAX_WEIGHT - self._trust) >> _LEARNING_SHIFT
        self._weights[self._situation] = self._trust + weight_delta
        pair_hash = (self._previous * _PAIR_MULTIPLIER + symbol) & (_PAIR_SLOTS - 1)
        self._after_two[self._two_slot] = symbol
        self._two_slot = self._pair_base + pair_hash
        self._guesses[0] = entry["follower"]
        self._guesses[1] = self._after_two.take(self._two_slot)
        self._previous, self._was_right = symbol, hits[1]
        self.history[self._step] = symbol
        self._step += 1
        if self._step.bit_count() == 1 and 64 <= self._step < len(self.history):
            self._recount()
        return start, width

    def _recount(self) -> None:
        recent = _transpose_blocked(self.history[self._counted_to : self._step])
        np.add.at(
            self._counts, (recent + self._symbol_base[:, None]).ravel(), np.uint16(1)
        )
        self._counted_to = self._step
        n_counted = self._n_symbols + self._step
        # uint16 sums wrap around, so each lane's symbol-0 entry can cancel the previous lane's sum.
        increments = self._counts.copy()
        increments[self._symbol_base[1:]] = -n_counted[:-1]
        self._entries["below"] = np.cumsum(increments, dtype=np.uint16) - self._counts
        self._entries["count"] = self._counts
        self._n_counted = np.array([n_counted, n_counted])
        self._divisor = n_counted.astype(np.float64)
        self._count_base = lengths_to_offsets(n_counted)[:-1]
        self._by_count = None


def encode_blocks(ids: np.ndarray, block_size: int) -> list[bytes]:
    """Compress a non-empty array of ids into blocks of ``block_size`` ids each."""
    chunks = [
        ids[start : start + block_size] for start in range(0, len(ids), block_size)
    ]
    symbols = np.ones((len(chunks), block_size), np.uint16)
    id_to_symbol = np.empty(int(ids.max()) + 1, np.uint16)
    alphabets = []
    for lane, chunk in enumerate(chunks):
        sorted_ids = np.sort(chunk)
        alphabets.append(
            sorted_ids.compress(
                np.concatenate([[True], sorted_ids[1:] != sorted_ids[:-1]])
            )
        )
        id_to_symbol[alphabets[-1]] = np.arange(1, len(alphabets[-1]) + 1)
        symbols[lane, : len(chunk)] = id_to_symbol.take(chunk)
    codes = _encode(
        _transpose_blocked(symbols), np.array([len(alphabet) for alphabet in alphabets])
    )
    return [
        _serialize_block(*contents)
        for contents in zip(chunks, alphabets, codes, strict=True)
    ]


def decode_blocks(blocks: Sequence[bytes], block_size: int) -> np.ndarray:
    """Decode any non-empty selection of blocks. Raises ``ValueError`` on a checksum mismatch."""
    checksums, counts, alphabets, codes = zip(*map(_parse_block, blocks), strict=True)
    n_symbols = np.array([len(alphabet) for alphabet in alphabets])
    symbols = _transpose_blocked(_decode(codes, n_symbols, block_size))
    offsets = lengths_to_offsets(counts)
    ids = np.empty(offsets[-1], ID)
    for lane, alphabet in enumerate(alphabets):
        chunk = alphabet.take(symbols[lane, : counts[lane]] - 1)
        if zlib.crc32(chunk) != checksums[lane]:
            raise ValueError("A block of token ids does not decode to what was written")
        ids[offsets[lane] : offsets[lane + 1]] = chunk
    return ids


def prepend_checksum(content: bytes) -> bytes:
    """Return ``content`` prefixed with its CRC-32."""
    return struct.pack("<I", zlib.crc32(content)) + content


def verify_and_strip_checksum(content: bytes) -> bytes:
    """Return the payload after the CRC-32 prefix. Raises ``ValueError`` on a checksum mismatch."""
    checksum, payload = content[:4], content[4:]
    if checksum != struct.pack("<I", zlib.crc32(payload)):
        raise ValueError("Stored token ids are damaged: a checksum does not match")
    return payload


def unpack(fmt: str, content: bytes) -> tuple:
    """Return the struct fields at the start of ``content``, followed by the remaining bytes."""
    return *struct.unpack_from(fmt, content), content[struct.calcsize(fmt) :]


def _serialize_block(ids: np.ndarray, alphabet: np.ndarray, code: np.ndarray) -> bytes:
    deltas = alphabet.astype(ID)
    deltas[1:] -= alphabet[:-1]
    # The deltas' high bytes are nearly all zero, so splitting into byte planes compresses better.
    compressed = zlib.compress(
        deltas.view(np.uint8).reshape(-1, ID.itemsize).T.tobytes(), 1
    )
    header = struct.pack(_HEADER, zlib.crc32(ids), len(ids), len(compressed))
    return prepend_checksum(header + compressed + code.tobytes())


def _parse_block(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    checksum, n_ids, n_alphabet_bytes, payload = unpack(
        _HEADER, verify_and_strip_checksum(block)
    )
    byte_planes = np.frombuffer(zlib.decompress(payload[:n_alphabet_bytes]), np.uint8)
    deltas = np.frombuffer(byte_planes.reshape(ID.itemsize, -1).T.tobytes(), ID)
    code = np.frombuffer(payload[n_alphabet_bytes:], ID)
    return checksum, n_ids, np.cumsum(deltas, dtype=ID), code


def _transpose_blocked(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in blocks of rows that fit in the CPU cache."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for row in range(0, len(matrix), _BAND_ROWS):
        transposed[:, row : row + _BAND_ROWS] = matrix[row : row + _BAND_ROWS].T
    return transposed


def _encode(symbols: np.ndarray, n_symbols: np.ndarray) -> list[np.ndarray]:
    """Encode symbols of shape ``(n_steps, n_lanes)``, and return each lane's code words."""
    n_steps, n_lanes = symbols.shape
    model = _ContextMixingModel(n_symbols, n_steps)
    words, cursor = np.zeros((n_steps + 1) * n_lanes, np.int64), np.arange(n_lanes)
    low = np.zeros(n_lanes, np.int64)
    range_size = np.full(n_lanes, 2**32)
    for symbol in symbols:
        scale = model.predict(range_size)
        start, width = model.observe(symbol)
        low += scale * start
        range_size = scale * width
        renorm_lanes = (range_size < _MIN_RANGE).nonzero()[0]
        positions = cursor[renorm_lanes]
        words[positions] = low[renorm_lanes]
        cursor[renorm_lanes] = positions + n_lanes
        low[renorm_lanes] = 0
        range_size[renorm_lanes] <<= 32
    words[cursor] = low
    lengths = cursor // n_lanes + 1
    # Words were stored with their overflow bits, so propagate the carries to the preceding words.
    words = words.reshape(-1, n_lanes)[: lengths.max()]
    for position in range(len(words) - 1, 0, -1):
        words[position - 1] += words[position] >> 32
    return [
        code[:length] for code, length in zip(words.astype(ID).T, lengths, strict=True)
    ]


def _decode(
    codes: Sequence[np.ndarray], n_symbols: np.ndarray, n_steps: int
) -> np.ndarray:
    """Decode each lane's code words into symbols of shape ``(n_steps, n_lanes)``."""
    model = _ContextMixingModel(n_symbols, n_steps)
    words = np.concatenate(codes)
    cursor = lengths_to_offsets([len(code) for code in codes])[:-1]
    value = words[cursor].astype(np.int64)
    range_size = np.full(len(codes), 2**32)
    for _ in range(n_steps):
        scale = model.predict(range_size)
        target = value.view(np.uint64) // scale.view(np.uint64)
        start, width = model.observe(model.symbol_at(target.astype(np.int32)))
        value -= scale * start
        range_size = scale * width
        renorm_lanes = (range_size < _MIN_RANGE).nonzero()[0]
        cursor[renorm_lanes] = positions = cursor[renorm_lanes] + 1
        value[renorm_lanes] = value[renorm_lanes] << 32 | words[positions]
        range_size[renorm_lanes] <<= 32
    return model.history
