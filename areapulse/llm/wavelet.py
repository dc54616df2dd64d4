"""Token shard file format: a compressed wavelet matrix (Claude, Navarro and Ordóñez, 2015).

Bit plane 0 stores the most significant bit of every token ID. Each subsequent plane stores the next bit, after the
IDs have been stably partitioned by the previous bit. Planes are split into blocks, each a checksummed Zstandard
frame. A directory of compressed sizes and set-bit counts lets rank and select read one block per plane::

    blocks, plane by plane | directory | documents | footer

The directory is one frame of little-endian int64 pairs (compressed size, set-bit count), one per block. The document
table is one frame of triples (document ID, null flag, token count). ``_FOOTER`` defines the footer layout.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from areapulse.llm.batches import sizes_to_offsets, find_run_starts

BLOCK_BITS = 1 << 16
_MAGIC = b"WAVEMTX1"
# Token count, plane count, bits per block, directory size in bytes, document table size in bytes, magic number.
_FOOTER = "<5q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)


def encode_shard(
    token_ids: np.ndarray,
    doc_ids: pa.Array,
    doc_lengths: np.ndarray,
    block_bits: int = BLOCK_BITS,
) -> bytes:
    """Serialize the concatenated token IDs of a batch of documents as a shard."""
    compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
    num_planes = max(int(token_ids.max()).bit_length(), 1)
    values = token_ids.astype(np.min_scalar_type((1 << num_planes) - 1))
    frames, directory = [], []
    for shift in reversed(range(num_planes)):
        zeros, ones = [], []
        for start in range(0, len(values), block_bits):
            block = values[start : start + block_bits]
            bits = (block & (1 << shift)) != 0
            zeros.append(block.compress(~bits))
            ones.append(block.compress(bits))
            frames.append(compress(np.packbits(bits).tobytes()))
            directory.append((len(frames[-1]), len(ones[-1])))
        values = np.concatenate(zeros + ones)
    documents = np.column_stack([doc_ids.fill_null(0), doc_ids.is_null(), doc_lengths])
    tables = [
        compress(np.asarray(table, "<i8").tobytes()) for table in (directory, documents)
    ]
    footer = struct.pack(
        _FOOTER, len(token_ids), num_planes, block_bits, *map(len, tables), _MAGIC
    )
    return b"".join([*frames, *tables, footer])


class WaveletShard:
    """Token shard reader. Only ``decode`` reads the whole file. Corruption raises instead of returning wrong IDs."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        end = file.size() - _FOOTER_BYTES
        footer = file.read_at(_FOOTER_BYTES, end) if end > 0 else b""
        if not footer.endswith(_MAGIC):
            raise ValueError("not a token shard, or cut short")
        *sizes, directory_bytes, document_bytes, _ = struct.unpack(_FOOTER, footer)
        self.n_tokens, self._planes, self._block_bits = sizes
        documents = self._frame(end - document_bytes, end, "<i8").reshape(-1, 3)
        directory = self._frame(
            end - document_bytes - directory_bytes, end - document_bytes, "<i8"
        ).reshape(-1, 2)
        self.doc_ids = pa.array(documents[:, 0], mask=documents[:, 1] > 0)
        self.doc_offsets = sizes_to_offsets(documents[:, 2])
        self._blocks = -(-self.n_tokens // self._block_bits)
        if (
            self.doc_offsets[-1] != self.n_tokens
            or len(directory) != self._planes * self._blocks
        ):
            raise ValueError("the shard's footer does not match its tables")
        self._frames = sizes_to_offsets(directory[:, 0])
        self._ones_before = np.array(
            [
                sizes_to_offsets(ones)
                for ones in directory[:, 1].reshape(self._planes, -1)
            ]
        )
        self._zeros = self.n_tokens - self._ones_before[:, -1]

    def decode(self) -> np.ndarray:
        """Decode all token IDs by inverting the stable partitions from the last plane to the first."""
        values = np.zeros(self.n_tokens, np.min_scalar_type((1 << self._planes) - 1))
        for shift, plane in enumerate(reversed(range(self._planes))):
            zeros = values[: self._zeros[plane]]
            ones = values[self._zeros[plane] :] | (1 << shift)
            values = np.empty_like(values)
            for block in range(self._blocks):
                start = block * self._block_bits
                bits = self._bits(plane, block)
                ones_start, ones_stop = self._ones_before[plane, block : block + 2]
                block_values = values[start : start + len(bits)]
                block_values[np.flatnonzero(bits)] = ones[ones_start:ones_stop]
                block_values[np.flatnonzero(~bits)] = zeros[
                    start - ones_start : start + len(bits) - ones_stop
                ]
        return values.astype("<u4")

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token IDs at the given positions."""
        token_ids = np.zeros(len(positions), np.int64)
        for plane in range(self._planes):
            ranks, next_ranks = self._rank(
                plane, np.concatenate([positions, positions + 1])
            ).reshape(2, -1)
            token_ids = token_ids << 1 | (next_ranks - ranks)
            positions = np.where(
                next_ranks > ranks, self._zeros[plane] + ranks, positions - ranks
            )
        return token_ids

    def count(self, token_id: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of a token ID, optionally within positions ``[start, stop)``."""
        low, high = self._descend(
            token_id, start, self.n_tokens if stop is None else stop
        )
        return int(high - low)

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of a token ID in ascending order."""
        positions = np.arange(*self._descend(token_id, 0, self.n_tokens))
        for shift, plane in enumerate(reversed(range(self._planes))):
            bit = token_id >> shift & 1
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def _descend(self, token_id: int, start: int, stop: int) -> np.ndarray:
        """Map a token's occurrences in ``[start, stop)`` to their contiguous range after the last partition."""
        bounds = np.array(
            [start, stop] if 0 <= token_id < 1 << self._planes else [0, 0]
        )
        for plane in range(self._planes):
            ranks = self._rank(plane, bounds)
            bounds = (
                self._zeros[plane] + ranks
                if token_id >> (self._planes - 1 - plane) & 1
                else bounds - ranks
            )
        return bounds

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        ranks = np.empty(len(positions), np.int64)
        for block, indices in _group_indices_by_key(
            np.minimum(positions // self._block_bits, self._blocks - 1)
        ):
            local_ranks = sizes_to_offsets(self._bits(plane, block))[
                positions[indices] - block * self._block_bits
            ]
            ranks[indices] = self._ones_before[plane, block] + local_ranks
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based rank k."""
        block_starts = np.arange(self._blocks) * self._block_bits
        ones_before = self._ones_before[plane, :-1]
        block_ranks = ones_before if bit else block_starts - ones_before
        positions = np.empty(len(ranks), np.int64)
        for block, indices in _group_indices_by_key(
            np.searchsorted(block_ranks, ranks, "right") - 1
        ):
            local_positions = np.flatnonzero(self._bits(plane, block) == bit)[
                ranks[indices] - block_ranks[block]
            ]
            positions[indices] = block_starts[block] + local_positions
        return positions

    def _bits(self, plane: int, block: int) -> np.ndarray:
        frame_index = plane * self._blocks + block
        packed = self._frame(
            self._frames[frame_index], self._frames[frame_index + 1], "u1"
        )
        return np.unpackbits(
            packed,
            count=min(self._block_bits, self.n_tokens - block * self._block_bits),
        ).view(bool)

    def _frame(self, start: int, stop: int, dtype: str) -> np.ndarray:
        return np.frombuffer(
            self._decompress(self._file.read_at(stop - start, start)), dtype
        )


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    return zip(keys[order[starts]].tolist(), np.split(order, starts[1:]))
