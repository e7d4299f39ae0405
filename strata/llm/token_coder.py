"""An adaptive context-mixing range coder for token ids, working on many blocks side by side.

Every id gets a probability from three predictions: the last id that followed the two ids
before it, the last one that followed the one before it, and the ids' frequencies. Each
context's share of the probability follows how often its prediction has been right so far.
A range coder turns the probabilities into bytes. Blocks learn their contexts from nothing
and carry a checksum, so each can be decoded alone with its segment's frequency table;
since they are independent, one numpy operation advances thousands of them by an id.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

VOCABULARY = 1 << 16
BLOCK_IDS = 2_048
#: Blocks coded side by side, which share a table of id frequencies.
LANES = 2_048
_LOW, _TOP = 1 << 32, 32           # a span has 33 to 48 bits and gives up 16 at a time
_COUNTS = 20                      # bits of the sum of frequencies
_SLOTS = 10                       # bits of a context table
_SEGMENT = "<III"  # blocks, bytes and crc32 of the frequency table
_HEADER = "<III"   # ids, bytes of code, crc32 of the ids


class _Mixer:
    """What a block's coder knows after each id, for all lanes."""

    def __init__(self, lanes: int, frequencies: np.ndarray):
        self.first_slot, self.first_kind = np.arange(lanes) << _SLOTS, np.arange(lanes) << 2
        seen = np.concatenate(([0], np.cumsum(frequencies > 0)))
        counts = np.concatenate(([0], np.cumsum(frequencies)))
        # Frequencies add up to a power of two, and every id that occurs keeps a part of it.
        self.cumulative = counts * ((1 << _COUNTS) - seen[-1]) // counts[-1] + seen
        self.sizes = np.diff(self.cumulative)
        self.known = [np.zeros(lanes << _SLOTS, np.int32) for _ in range(2)]  # an id and two bits of trust in it
        self.right = [np.full(lanes * 4, 400, np.int64) for _ in range(2)]
        self.last = np.zeros((2, lanes), np.int64)

    def ids_by_place(self) -> np.ndarray:
        return np.repeat(np.arange(VOCABULARY, dtype=np.uint16), self.sizes)

    def predict(self, span: np.ndarray) -> None:
        """Guesses the ids of the first lanes and divides their spans: a part for each guess, the rest by frequency."""
        n = len(span)
        one, two, base, mask = self.last[0, :n] * 40503, self.last[1, :n] * 30011, self.first_slot[:n], (1 << _SLOTS) - 1
        self.slots = [base | (one >> 4 & mask), base | ((one ^ two) >> 3 & mask)]
        entries = [known.take(slots) for known, slots in zip(self.known, self.slots)]
        self.trust = [entry & 3 for entry in entries]
        self.guess = [entry >> 2 for entry in entries]
        self.kinds = [self.first_kind[:n] + trust for trust in self.trust]
        self.hits = [right.take(kinds) for right, kinds in zip(self.right, self.kinds)]
        part_two = (span >> 12) * self.hits[1]
        left = span - part_two
        part_one = (left >> 12) * self.hits[0]
        self.parts = [part_one, part_two]
        self.guessed = part_one + part_two
        self.unit = span - self.guessed >> _COUNTS

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of the ids' parts of the spans."""
        one, two = self.hit = [guess == ids for guess in self.guess]
        start = self.guessed + self.unit * self.cumulative.take(ids)
        length = self.unit * self.sizes.take(ids)
        hit = np.flatnonzero(one | two)
        one, two, part_one, part_two = (x.take(hit) for x in (one, two, *self.parts))
        start[hit] = part_two * ~two
        length[hit] = part_one * one + part_two * two  # both, side by side, if the guesses agree
        return start, length

    def find(self, ahead: np.ndarray, by_place: np.ndarray) -> np.ndarray:
        """The ids whose parts of the spans hold the values."""
        # Quotients have 20 bits and divisors at most 28, so floating point gives them exactly.
        ids = by_place.take(((ahead - self.guessed) / self.unit).astype(np.int64), mode="clip").astype(np.int64)
        np.copyto(ids, self.guess[0], where=ahead < self.guessed)
        np.copyto(ids, self.guess[1], where=ahead < self.parts[1])
        return ids

    def learn(self, ids: np.ndarray) -> None:
        """Takes in the ids that `interval` was called with."""
        n, entry = len(ids), ids.astype(np.int32) << 2
        for k, hit in enumerate(self.hit):
            # Moves towards a share that leaves room for other ids.
            self.right[k][self.kinds[k]] = self.hits[k] + (hit * 3640 + 40 - self.hits[k] >> 5)
            self.known[k][self.slots[k]] = entry | np.minimum(self.trust[k] + 1, 3) * hit
        self.last[1, :n] = self.last[0, :n]
        self.last[0, :n] = ids


def encode_ids(ids: np.ndarray) -> bytes:
    """Codes ids below 65,536 in equal segments of about LANES blocks; no ids give no bytes."""
    if len(ids) and int(ids.max()) >= VOCABULARY:
        raise ValueError("an id has more than 16 bits")
    blocks = -(-len(ids) // BLOCK_IDS)
    size = -(-blocks // max(1, round(blocks / LANES))) * BLOCK_IDS
    return b"".join(_segment(ids[i:i + size]) for i in range(0, len(ids), size or 1))


def _segment(ids: np.ndarray) -> bytes:
    """A frequency table, then blocks of a header and their code."""
    lanes, longest = -(-len(ids) // BLOCK_IDS), min(BLOCK_IDS, len(ids))
    padded = np.zeros(lanes * BLOCK_IDS, np.uint16)
    padded[:len(ids)] = ids
    steps = np.ascontiguousarray(padded.reshape(lanes, BLOCK_IDS).T)
    last = len(ids) - (lanes - 1) * BLOCK_IDS
    frequencies = np.bincount(ids, minlength=VOCABULARY)
    mixer = _Mixer(lanes, frequencies)
    low, span = np.zeros(lanes, np.int64), np.full(lanes, 1 << 48, np.int64)
    # Lanes advance about evenly, so what a step writes lies close together.
    digits, used = np.zeros((2 * longest + 8, lanes), np.int32), np.zeros(lanes, np.int64)

    def shift(which: np.ndarray) -> None:
        at, value = used.take(which), low.take(which)
        digits[at, which] = value >> _TOP  # may hold a carry into the digit before
        used[which] = at + 1
        low[which] = (value & (_LOW - 1)) << 16

    for t in range(longest):
        n = lanes if t < last else lanes - 1
        mixer.predict(span[:n])
        now = steps[t, :n].astype(np.int64)
        start, span[:n] = mixer.interval(now)
        low[:n] += start
        for _ in range(2):
            short = np.flatnonzero(span[:n] < _LOW)
            if not len(short):
                break
            shift(short)
            span[short] <<= 16
        mixer.learn(now)
    for _ in range(3):
        shift(np.arange(lanes))
    digits = digits[:used.max()]  # the rest was never touched and takes no memory
    for k in range(len(digits) - 1, 0, -1):
        digits[k - 1] += digits[k] >> 16
    codes = np.ascontiguousarray(digits.astype(np.uint16).T)
    table = zlib.compress(frequencies.astype("<u4").tobytes(), 6)
    out = [struct.pack(_SEGMENT, lanes, len(table), zlib.crc32(table)), table]
    for lane in range(lanes):
        own = ids[lane * BLOCK_IDS:(lane + 1) * BLOCK_IDS]
        code = codes[lane, :used[lane]].astype("<u2").tobytes()
        out += [struct.pack(_HEADER, len(own), len(code), zlib.crc32(own.astype("<u4").tobytes())), code]
    return b"".join(out)


def decode_ids(data: bytes) -> np.ndarray:
    """The ids of coded segments; a table or block that doesn't have its checksum is an error."""
    parts, at = [np.zeros(0, np.uint32)], 0
    while at < len(data):
        lanes, size, check = struct.unpack_from(_SEGMENT, data, at)
        at += struct.calcsize(_SEGMENT)
        if zlib.crc32(data[at:at + size]) != check:
            raise ValueError("a frequency table is damaged")
        frequencies = np.frombuffer(zlib.decompress(data[at:at + size]), "<u4").astype(np.int64)
        at += size
        blocks = []
        for _ in range(lanes):
            count, size, check = struct.unpack_from(_HEADER, data, at)
            at += struct.calcsize(_HEADER)
            blocks.append((count, check, np.frombuffer(data, "<u2", size // 2, at)))
            at += size
        for (_, check, _), ids in zip(blocks, _decoded(blocks, frequencies)):
            if zlib.crc32(ids.astype("<u4").tobytes()) != check:
                raise ValueError("a block is damaged")
            parts.append(ids.astype(np.uint32))
    return np.concatenate(parts)


def _decoded(blocks: list[tuple], frequencies: np.ndarray) -> list[np.ndarray]:
    """The ids of a segment's blocks, of which only the last may be shorter."""
    lanes, lengths = len(blocks), [count for count, _, _ in blocks]
    codes = np.zeros((lanes, max(len(code) for _, _, code in blocks) + 8), np.uint16)
    for lane, (_, _, code) in enumerate(blocks):
        codes[lane, :len(code)] = code
    codes = np.ascontiguousarray(codes.T)
    mixer = _Mixer(lanes, frequencies)
    by_place = mixer.ids_by_place()
    # Three digits of code are in view.
    span, ahead_at = np.full(lanes, 1 << 48, np.int64), np.full(lanes, 3)
    first = codes[:3].astype(np.int64)
    ahead = (first[0] << 32) | (first[1] << 16) | first[2]
    out = np.zeros((max(lengths), lanes), np.uint16)
    for t in range(len(out)):
        n = lanes if t < lengths[-1] else lanes - 1
        mixer.predict(span[:n])
        ids = mixer.find(ahead[:n], by_place)
        start, span[:n] = mixer.interval(ids)
        ahead[:n] -= start
        for _ in range(2):
            short = np.flatnonzero(span[:n] < _LOW)
            if not len(short):
                break
            span[short] <<= 16
            at = ahead_at.take(short)
            ahead[short] = ahead.take(short) << 16 | codes[at, short]
            ahead_at[short] = at + 1
        out[t, :n] = ids
        mixer.learn(ids)
    out = np.ascontiguousarray(out.T)
    return [out[lane, :n] for lane, n in enumerate(lengths)]
