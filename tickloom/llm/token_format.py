"""Token file format: blocks of token ids stored as compressed bit planes, with an index for random access.

All numbers are little-endian. A file contains the following sections, in order:

    chunks          one zstandard frame per plane for each block of `block_ids` tokens (the last may be shorter)
    chunk index     int64 start offset of each frame, followed by the end offset of the last frame
    document index  int64 id of each document, followed by the int64 token count of each document
    footer          block_ids, id_bytes, plane_bits, token count and document count as int64, then the 8-byte MAGIC
"""

import struct
from dataclasses import astuple, dataclass
from typing import BinaryIO

import numpy as np

from tickloom.llm.planes import BitPlaneCodec
from tickloom.llm.tokenizer import TokenIds

MAGIC = b"TOKPLAN1"
_FOOTER = struct.Struct("<5q8s")


@dataclass(frozen=True)
class BlockLayout:
    block_ids: int
    id_bytes: int
    plane_bits: int

    @property
    def planes(self) -> int:
        return self.id_bytes * 8 // self.plane_bits


class TokenWriter:
    """Writes documents to `stream`, buffering less than one block of tokens. Call `finish` to finalize the file."""

    def __init__(self, stream: BinaryIO, layout: BlockLayout) -> None:
        self._stream = stream
        self._layout = layout
        self._codec = BitPlaneCodec(layout.plane_bits)
        self._waiting = np.empty(0, dtype=np.uint32)
        self._chunk_index, self._lengths = [0], []
        self.doc_ids: list[int] = []
        self.n_tokens = 0

    def add(self, doc_ids: list[int], tokens: TokenIds) -> None:
        self.doc_ids += doc_ids
        self._lengths += tokens.lengths.tolist()
        self.n_tokens += len(tokens.ids)
        ids = np.concatenate([self._waiting, tokens.ids])
        block_size = self._layout.block_ids
        *full_blocks, remainder = np.split(
            ids, range(block_size, len(ids) + 1, block_size)
        )
        for block in full_blocks:
            self._write_block(block)
        self._waiting = remainder.copy()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block(self._waiting)
        self._stream.write(
            np.array(
                self._chunk_index + self.doc_ids + self._lengths, dtype="<i8"
            ).tobytes()
        )
        self._stream.write(
            _FOOTER.pack(
                *astuple(self._layout), self.n_tokens, len(self.doc_ids), MAGIC
            )
        )

    def _write_block(self, block: np.ndarray) -> None:
        for frame in self._codec.pack(block, self._layout.id_bytes):
            self._stream.write(frame)
            self._chunk_index.append(self._chunk_index[-1] + len(frame))


class TokenReader:
    """Random-access reader for a token file. `doc_ids` and `lengths` list the documents in storage order."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        footer_offset = stream.seek(0, 2) - _FOOTER.size
        footer = self._bytes(footer_offset, _FOOTER.size) if footer_offset >= 0 else b""
        if not footer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        *layout_fields, self.n_tokens, n_documents, _ = _FOOTER.unpack(footer)
        self.layout = BlockLayout(*layout_fields)
        self._codec = BitPlaneCodec(self.layout.plane_bits)
        n_offsets = -(-self.n_tokens // self.layout.block_ids) * self.layout.planes + 1
        index_size = 8 * (n_offsets + 2 * n_documents)
        indexes = np.frombuffer(
            self._bytes(footer_offset - index_size, index_size), "<i8"
        )
        self._chunk_index, self.doc_ids, self.lengths = np.split(
            indexes, [n_offsets, n_offsets + n_documents]
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions `[start, stop)`, decoding only the blocks that contain them."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"ids {start} to {stop} are not among the file's {self.n_tokens}"
            )
        block_size = self.layout.block_ids
        blocks = [
            self._block(index)
            for index in range(start // block_size, -(-stop // block_size))
        ]
        return np.concatenate([np.empty(0, dtype=np.uint32), *blocks])[
            start % block_size :
        ][: stop - start]

    def _block(self, index: int) -> np.ndarray:
        block_size = self.layout.block_ids
        n_planes = self.layout.planes
        offsets = self._chunk_index[index * n_planes : (index + 1) * n_planes + 1]
        chunk = np.frombuffer(
            self._bytes(offsets[0], offsets[-1] - offsets[0]), np.uint8
        )
        return self._codec.unpack(
            np.split(chunk, offsets[1:-1] - offsets[0]),
            min(block_size, self.n_tokens - index * block_size),
        )

    def _bytes(self, offset: int, size: int) -> bytes:
        self._stream.seek(int(offset))
        return self._stream.read(int(size))
