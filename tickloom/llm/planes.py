"""Transpose unsigned integers into byte or bit planes and compress each plane separately with zstandard.

Small ids are the most frequent, so the high-order planes are nearly constant. A compressor cannot exploit this
while they are interleaved with the high-entropy low-order bytes.
"""

from collections.abc import Sequence

import numpy as np
import zstandard


def bytes_needed(max_value: int) -> int:
    return max(1, -(-int(max_value).bit_length() // 8))


class BitPlaneCodec:
    """Encodes integers as compressed planes of `plane_bits` bits (8 or 1), least significant first."""

    def __init__(self, plane_bits: int = 8, level: int = 1) -> None:
        if plane_bits not in (1, 8):
            raise ValueError("a plane holds 1 or 8 bits of each value")
        self._bitwise = plane_bits == 1
        self._compress = zstandard.ZstdCompressor(
            level=level, write_checksum=True
        ).compress
        self._decompress = zstandard.ZstdDecompressor().decompress

    def pack(self, values: np.ndarray, width: int | None = None) -> list[bytes]:
        """Compress the low `width` bytes of `values` into planes. The default width fits the largest value."""
        min_width = bytes_needed(values.max(initial=0))
        width = width or min_width
        if min_width > width:
            raise ValueError(f"{values.max()} does not fit in {width} bytes")
        dtype = _unsigned_dtype(width)
        planes = (
            values.astype(dtype).view(np.uint8).reshape(-1, dtype.itemsize).T[:width]
        )
        if self._bitwise:
            planes = [
                np.packbits(plane & (1 << bit)) for plane in planes for bit in range(8)
            ]
        return [self._compress(plane.tobytes()) for plane in planes]

    def unpack(self, packed: Sequence[bytes], count: int | None = None) -> np.ndarray:
        """Decode the output of `pack`. Bit planes are padded to whole bytes, so they require the value `count`."""
        planes = np.stack(
            [np.frombuffer(self._decompress(plane), np.uint8) for plane in packed]
        )
        if self._bitwise:
            planes = np.packbits(
                np.unpackbits(planes, axis=1, count=count), axis=0, bitorder="little"
            )
        dtype = _unsigned_dtype(len(planes))
        values = np.zeros((planes.shape[1], dtype.itemsize), dtype=np.uint8)
        for byte_index, plane in enumerate(planes):
            values[:, byte_index] = plane
        return values.view(dtype).ravel()


def _unsigned_dtype(width: int) -> np.dtype:
    return np.dtype(f"<u{1 << (width - 1).bit_length()}")
