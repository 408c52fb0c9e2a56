"""Patched frame-of-reference packing of token ids.

Ids are cut into blocks of `BLOCK`. Each block stores its minimum and packs the
differences to it at the bit width that `FITS_SHARE` of them fit. The few
larger ones keep their low bits in place and put the rest on an exception list.
An index holds where each block starts, so any block can be read alone.

Layout of one packed run, little-endian:
  4 bytes magic `PFR1`, u32 number of ids, u32 number of blocks, then
  per block: u32 minimum, u8 width, u16 number of exceptions, u32 start of its bits,
  u32 start of its exceptions; then all bits; then all exceptions (u16 position, u32 high bits).
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
FITS_SHARE = 0.9
_MAGIC = b"PFR1"
_HEAD = np.dtype([("n", "<u4"), ("blocks", "<u4")])
_INDEX = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "<u2"), ("bits_at", "<u4"), ("exceptions_at", "<u4")])
_EXCEPTION = np.dtype([("position", "<u2"), ("high", "<u4")])


def _bits_of(values: np.ndarray) -> np.ndarray:
    """Number of bits each value needs."""
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.int64)


def pack(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    head = np.array([(n, blocks)], _HEAD).tobytes()
    if not n:
        return _MAGIC + head
    table = np.full(blocks * BLOCK, ids[-1], np.uint32)
    table[:n] = ids
    table = table.reshape(blocks, BLOCK)
    least = table.min(axis=1)
    rest = table - least[:, None]
    at = int(np.ceil(BLOCK * FITS_SHARE)) - 1
    width = _bits_of(np.partition(rest, at, axis=1)[:, at])
    size = width * BLOCK // 8
    index = np.zeros(blocks, _INDEX)
    index["least"], index["width"] = least, width
    starts = np.cumsum(size) - size
    index["bits_at"] = starts
    bits = np.zeros(int(size.sum()), np.uint8)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        spread = (rest[own][:, :, None] >> np.arange(w, dtype=np.uint32)).astype(np.uint8) & 1
        packed = np.packbits(spread.reshape(len(own), -1), axis=1, bitorder="little")
        bits[starts[own][:, None] + np.arange(packed.shape[1])] = packed
    high = (rest.astype(np.uint64) >> width[:, None].astype(np.uint64)).astype(np.uint32)
    block, position = np.nonzero(high)
    exceptions = np.zeros(len(block), _EXCEPTION)
    exceptions["position"], exceptions["high"] = position, high[block, position]
    count = np.bincount(block, minlength=blocks)
    index["exceptions"], index["exceptions_at"] = count, np.cumsum(count) - count
    return b"".join([_MAGIC, head, index.tobytes(), bits.tobytes(), exceptions.tobytes()])


def unpack(data: bytes) -> np.ndarray:
    """The ids that `pack` was given."""
    if data[:4] != _MAGIC:
        raise ValueError("not a packed run of token ids")
    n, blocks = np.frombuffer(data, _HEAD, 1, 4)[0]
    n, blocks = int(n), int(blocks)
    if not n:
        return np.zeros(0, np.uint32)
    at = 4 + _HEAD.itemsize
    index = np.frombuffer(data, _INDEX, blocks, at)
    at += index.nbytes
    width = index["width"].astype(np.int64)
    bits = np.frombuffer(data, np.uint8, int((width * BLOCK // 8).sum()), at)
    exceptions = np.frombuffer(data, _EXCEPTION, offset=at + bits.nbytes)
    out = np.zeros((blocks, BLOCK), np.uint32)
    starts = index["bits_at"].astype(np.int64)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        packed = bits[starts[own][:, None] + np.arange(w * BLOCK // 8)]
        spread = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(own), BLOCK, w)
        values = np.zeros((len(own), BLOCK), np.uint32)
        for k in range(w):
            values |= spread[:, :, k].astype(np.uint32) << np.uint32(k)
        out[own] = values
    block = np.repeat(np.arange(blocks), index["exceptions"])
    out[block, exceptions["position"]] |= exceptions["high"] << width[block].astype(np.uint32)
    out += index["least"][:, None]
    return out.reshape(-1)[:n]
