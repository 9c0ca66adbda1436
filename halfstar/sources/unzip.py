"""Executor-side zip reading: decompress archive members into text blocks while verifying their integrity."""

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Collection, Generator, Iterator
from itertools import islice

import pyarrow as pa

from halfstar.session import register_pickle_by_value
from halfstar.sources.remote import open_filesystem

register_pickle_by_value(__name__)

BLOCK_CHARS = 32_768
BLOCKS_PER_BATCH = 256
READ_BYTES = 2**20

# The only `damage` value that can be detected after some of an archive's blocks have already been emitted.
CORRUPT_MEMBER = "corrupt_member"

BLOCK_SCHEMA = pa.schema(
    [
        ("n_bytes", pa.int64()),
        ("digest", pa.string()),
        ("damage", pa.string()),
        ("member", pa.string()),
        ("first_line_no", pa.int64()),
        ("n_lines", pa.int64()),
        ("text", pa.string()),
    ]
)

# Exceptions raised by zipfile and its codecs on truncated, corrupt, encrypted or unsupported content.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """A file could not be read from storage. This does not imply corruption, so the task fails and is retried."""


class _StorageFileWrapper(io.RawIOBase):
    """File wrapper that raises read failures as `StorageError` so they are not mistaken for corruption."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("position before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        read_size = min(len(buffer), self._size - self._position)
        try:
            data = (
                self._file.read_at(read_size, self._position) if read_size > 0 else b""
            )
        except OSError as error:
            raise StorageError(error) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def _read_member_blocks(member: io.BufferedIOBase, path: str) -> Iterator[dict]:
    """Yield blocks of complete lines joined by LF. An empty member yields one block with zero lines."""
    line_no = 1
    with io.TextIOWrapper(
        member, encoding="utf-8", errors="replace", newline=None
    ) as reader:
        while text := reader.read(BLOCK_CHARS) + reader.readline():
            text = text.removesuffix("\n")
            n_lines = text.count("\n") + 1
            yield {
                "member": path,
                "first_line_no": line_no,
                "n_lines": n_lines,
                "text": text,
            }
            line_no += n_lines
    if line_no == 1:
        yield {"member": path, "first_line_no": 1, "n_lines": 0}


def _read_verified_blocks(
    file: io.BufferedReader, names: Collection[str]
) -> Generator[dict, None, str | None]:
    """Yield the named members' blocks, reading every member fully to verify its checksum. Return any `damage` value."""
    try:
        archive = zipfile.ZipFile(file)
    except _CORRUPTION_ERRORS:
        return "not_a_complete_zip"
    paths = archive.namelist()
    if len(set(paths)) < len(paths):
        return "repeated_member"
    try:
        for path in paths:
            with archive.open(path) as member:
                if path.rpartition("/")[2] in names:
                    yield from _read_member_blocks(member, path)
                else:
                    while member.read(READ_BYTES):
                        pass
    except _CORRUPTION_ERRORS:
        return CORRUPT_MEMBER
    return None


def read_archive_rows(
    archive_file: pa.NativeFile, names: Collection[str]
) -> Iterator[dict]:
    """Yield the named members' blocks, then a summary row with the archive's size, digest and validation result."""
    with archive_file, io.BufferedReader(
        _StorageFileWrapper(archive_file), READ_BYTES
    ) as file:
        fingerprint = {
            "n_bytes": archive_file.size(),
            "digest": hashlib.file_digest(file, "sha256").hexdigest(),
        }
        damage = (
            (yield from _read_verified_blocks(file, names))
            if fingerprint["n_bytes"]
            else "empty_file"
        )
    yield fingerprint | {"damage": damage}


def inflate(
    batches: Iterator[pa.RecordBatch], names: Collection[str], uri: str | None
) -> Iterator[pa.RecordBatch]:
    """Apply `read_archive_rows` to the file at each `path` under `uri`, or to each `content` value if there is no `uri`.

    Files and members are streamed, so memory usage does not grow with their size.
    """
    filesystem = open_filesystem(uri) if uri else None
    for batch in batches:
        if filesystem is None:
            metadata = batch.drop_columns("content")
            files = (
                pa.BufferReader(content.as_buffer()) for content in batch["content"]
            )
        else:
            metadata = batch
            files = map(filesystem.open_input_file, batch["path"].to_pylist())
        schema = pa.schema([*metadata.schema, *BLOCK_SCHEMA])
        archives = zip(metadata.to_pylist(), files, strict=True)
        rows = (
            file_metadata | row
            for file_metadata, file in archives
            for row in read_archive_rows(file, names)
        )
        while chunk := list(islice(rows, BLOCKS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)
