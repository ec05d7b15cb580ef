"""Read and write the Zstandard seekable format: independent frames followed by a skippable frame listing their sizes.

Any Zstandard reader can read the frames as one stream. A reader that parses the seek table can decompress any frame
independently.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from tillcast.llm.batches import lengths_to_offsets

# Magic numbers, and the struct formats and sizes of the seek table's header, entries and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"
_ENTRY, _ENTRY_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9


class FrameWriter:
    """Buffers whole records into frames of at least ``frame_bytes``. ``finish`` flushes and appends the seek table."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int, level: int):
        self.sink, self.frame_bytes = sink, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self.pending = bytearray()
        self.entries = []
        self.written = 0

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        location = len(self.entries), len(self.pending)
        self.pending += record
        if len(self.pending) >= self.frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        if self.pending:
            self._end_frame()
        seek_table = b"".join(self.entries) + struct.pack(
            _FOOTER, len(self.entries), 0, _SEEKABLE_MAGIC
        )
        self.sink.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self.compressor.compress(self.pending)
        self.written += self.sink.write(frame)
        self.entries.append(struct.pack(_ENTRY, len(frame), len(self.pending)))
        self.pending = bytearray()


class FrameReader:
    """Loads the seek table of an open file and reads individual frames on demand."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        self.decompressor = zstandard.ZstdDecompressor()
        table_end = max(source.size() - _FOOTER_BYTES, 0)
        num_frames, flags, magic = struct.unpack(
            _FOOTER, source.read_at(_FOOTER_BYTES, table_end).ljust(_FOOTER_BYTES)
        )
        if (flags, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError(
                "the file does not end in a seek table; it may have been cut off"
            )
        entries = np.frombuffer(
            source.read_at(
                num_frames * _ENTRY_BYTES, table_end - num_frames * _ENTRY_BYTES
            ),
            "<u4",
        )
        self.offsets = lengths_to_offsets(entries[::2]).tolist()

    def frame(self, index: int) -> bytes:
        start, stop = self.offsets[index : index + 2]
        return self.decompressor.decompress(self.source.read_at(stop - start, start))
