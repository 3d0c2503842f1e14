"""Build, serialize and query tabix indexes (Li 2011), the standard position index for BGZF-compressed VCF files.

Each contig is covered by a six-level hierarchy of bins. A record is assigned to the smallest bin that contains it,
and each bin lists the file chunks holding its records. The linear index maps each window (a bin of the smallest size)
to the offset of the first overlapping record.
"""

import gzip
import io
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np

from exospark.sources import bgzf

SUFFIX = ".tbi"

WINDOW_BITS = 14
MAX_POSITION = 1 << 29

# The magic bytes; the VCF preset (format code, contig/start/end column numbers, comment character, lines to skip);
# and the ID of the pseudo-bin that stores a contig's offset range and record count.
_MAGIC = b"TBI\1"
_VCF_PRESET = (2, 1, 2, 0, ord("#"), 0)
_SUMMARY_BIN = 37450

_N_LEVELS, _BITS_PER_LEVEL = 6, 3

Chunk = tuple[int, int]


def _bins_by_level(first_window: int, last_window: int) -> Iterator[range]:
    """Yield the IDs of the bins overlapping an inclusive window range at each level, smallest bins first."""
    for level in reversed(range(_N_LEVELS)):
        shift = _BITS_PER_LEVEL * (_N_LEVELS - 1 - level)
        first_bin = (8**level - 1) // 7
        yield range(
            first_bin + (first_window >> shift), first_bin + (last_window >> shift) + 1
        )


@dataclass
class ContigIndex:
    """Index for one contig: virtual offset chunks per bin (``bins``) and first record offset per window (``windows``)."""

    bins: dict[int, list[Chunk]] = field(default_factory=dict)
    windows: dict[int, int] = field(default_factory=dict)
    n_records: int = 0

    def add(
        self, first_window: int, last_window: int, chunk: Chunk, n_records: int
    ) -> None:
        """Index a ``chunk`` whose records span ``first_window`` through ``last_window``."""
        bin_id = next(
            bins[0]
            for bins in _bins_by_level(first_window, last_window)
            if len(bins) == 1
        )
        self.bins.setdefault(bin_id, []).append(chunk)
        for window in range(first_window, last_window + 1):
            self.windows[window] = min(chunk[0], self.windows.get(window, chunk[0]))
        self.n_records += n_records

    def chunks(self, start: int, end: int) -> list[Chunk]:
        """Return chunks covering all records that overlap a 0-based, half-open interval."""
        first_window = max(start, 0) >> WINDOW_BITS
        last_window = min(end, MAX_POSITION) - 1 >> WINDOW_BITS
        candidates = (
            chunk
            for bins in _bins_by_level(first_window, last_window)
            for bin_id in bins
            for chunk in self.bins.get(bin_id, ())
        )
        min_offset = self.windows.get(first_window, 0)
        return [
            (max(begin, min_offset), stop)
            for begin, stop in candidates
            if stop > min_offset
        ]


def merge_chunks(chunks: list[Chunk], max_bytes: int = 0) -> list[Chunk]:
    """Sort chunks and remove overlaps, merging adjacent or overlapping ones up to ``max_bytes`` of compressed data."""
    merged = []
    for begin, end in sorted(chunks):
        if merged and begin <= merged[-1][1]:
            prev_begin, prev_end = merged[-1]
            if end <= prev_end:
                continue
            begin = (
                merged.pop()[0]
                if end - prev_begin >> bgzf.OFFSET_BITS <= max_bytes
                else prev_end
            )
        merged.append((begin, end))
    return merged


def to_bytes(index: Mapping[str, ContigIndex]) -> bytes:
    """Serialize an index to tabix format. Contigs must be in the same order as their records."""
    contig_names = b"".join(name.encode() + b"\0" for name in index)
    parts = [
        _MAGIC,
        struct.pack("<8i", len(index), *_VCF_PRESET, len(contig_names)),
        contig_names,
    ]
    for contig_index in index.values():
        bins = {
            bin_id: merge_chunks(chunks)
            for bin_id, chunks in sorted(contig_index.bins.items())
        }
        extent = min(chunks[0][0] for chunks in bins.values()), max(
            chunks[-1][1] for chunks in bins.values()
        )
        bins[_SUMMARY_BIN] = [extent, (contig_index.n_records, 0)]
        parts.append(struct.pack("<i", len(bins)))
        parts += [
            struct.pack("<Ii", bin_id, len(chunks)) + np.array(chunks, "<u8").tobytes()
            for bin_id, chunks in bins.items()
        ]
        linear_index = np.array(
            [
                contig_index.windows.get(window, extent[1])
                for window in range(max(contig_index.windows) + 1)
            ],
            "<u8",
        )
        parts.append(
            struct.pack("<i", len(linear_index))
            + np.minimum.accumulate(linear_index[::-1])[::-1].tobytes()
        )
    return bgzf.compress_blocks(b"".join(parts))[0] + bgzf.EOF_MARKER


def from_bytes(content: bytes) -> dict[str, ContigIndex]:
    """Deserialize a tabix index written by ``to_bytes`` or by another tool."""
    stream = io.BytesIO(gzip.decompress(content))

    def read_struct(fmt: str) -> tuple:
        return struct.unpack(f"<{fmt}", stream.read(struct.calcsize(f"<{fmt}")))

    if stream.read(len(_MAGIC)) != _MAGIC:
        raise ValueError("Not a complete position index.")
    index = {
        name.decode(): ContigIndex()
        for name in stream.read(read_struct("8i")[-1]).split(b"\0")[:-1]
    }
    for contig_index in index.values():
        for _ in range(*read_struct("i")):
            bin_id, n_chunks = read_struct("Ii")
            contig_index.bins[bin_id] = [read_struct("2Q") for _ in range(n_chunks)]
        contig_index.n_records = contig_index.bins.pop(_SUMMARY_BIN, [(0, 0)])[-1][0]
        contig_index.windows = dict(enumerate(read_struct(f"{read_struct('i')[0]}Q")))
    return index
