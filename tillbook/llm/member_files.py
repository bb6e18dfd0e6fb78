"""Multi-member gzip files that let a task read any member by its byte range."""

import hashlib
import re
import uuid
import zlib
from urllib.parse import quote

from pyarrow import fs

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 1


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified folder URI to its filesystem and path."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", folder), safe=":/@"))


def read_gzip_member(file, offset: int, length: int) -> bytes:
    """Read and decompress the gzip member at the given byte range of an open file."""
    return zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)


class GzipMemberWriter:
    """Writes to a hidden temporary file, then renames it to its content hash on completion.

    A failed task therefore leaves no visible file, and task retries are idempotent.
    """

    def __init__(self, folder: str):
        self._filesystem, self._folder = resolve_filesystem(folder)
        self._filesystem.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}"
        self._stream = self._filesystem.open_output_stream(
            self._draft, buffer_size=1 << 20
        )
        self._hash = hashlib.sha1()
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Append a gzip member and return its offset and length."""
        member = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._stream.write(member)
        self._hash.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def finish(self, suffix: str) -> str:
        """Commit the file and return its final name."""
        self._stream.close()
        name = self._hash.hexdigest()[:24] + suffix
        self._filesystem.move(self._draft, f"{self._folder}/{name}")
        return name
