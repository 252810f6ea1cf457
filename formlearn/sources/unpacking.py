"""Open files as byte streams, decompressing them based on their case-insensitive extension."""

import bz2
import gzip
import io
import lzma
import tarfile
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import partial
from typing import BinaryIO

import pyarrow as pa

from formlearn.sources.stores import FileSystemCache

_BUFFER_BYTES = 2**16

# Errors raised for missing, truncated or corrupt files. Encrypted archives raise RuntimeError.
READ_ERRORS = (
    OSError,
    EOFError,
    RuntimeError,
    lzma.LZMAError,
    tarfile.TarError,
    zipfile.BadZipFile,
    zlib.error,
)


@contextmanager
def _open_single_zip_member(packed: BinaryIO) -> Iterator[BinaryIO]:
    with zipfile.ZipFile(packed) as archive:
        members = [member for member in archive.infolist() if not member.is_dir()]
        if len(members) != 1:
            raise zipfile.BadZipFile(
                f"the archive holds {len(members)} files instead of one"
            )
        with archive.open(members[0]) as member:
            yield member


@contextmanager
def _open_single_tar_member(packed: BinaryIO) -> Iterator[BinaryIO]:
    with tarfile.open(fileobj=packed, mode="r|") as archive:
        members = filter(tarfile.TarInfo.isfile, archive)
        if (first_member := next(members, None)) is None:
            raise tarfile.ReadError("the archive holds no file")
        yield archive.extractfile(first_member)
        if next(members, None):
            raise tarfile.ReadError("the archive holds more than one file")


DECOMPRESSORS: dict[str, Callable[[BinaryIO], AbstractContextManager[BinaryIO]]] = {
    "gz": gzip.open,
    "bz2": bz2.open,
    "xz": lzma.open,
    "zst": partial(pa.CompressedInputStream, compression="zstd"),
    "zip": _open_single_zip_member,
    "tar": _open_single_tar_member,
}
# Matches compression and archive extensions. Valid as both a Python and a Spark regex.
COMPRESSED_SUFFIX_PATTERN = rf"(?i:(?:\.tar)?\.(?:{'|'.join(DECOMPRESSORS)}))$"


@contextmanager
def open_unpacked(stores: FileSystemCache, address: str) -> Iterator[BinaryIO]:
    """Open a file with streaming decompression. Only plain files are seekable."""
    *_, inner_ext, outer_ext = [
        "",
        "",
        *address.rpartition("/")[2].lower().split(".")[1:],
    ]
    codecs = (
        [outer_ext, *[inner_ext] * (inner_ext == "tar")]
        if outer_ext in DECOMPRESSORS
        else []
    )
    file_system, path = stores.locate(address)
    with ExitStack() as stack:
        stream = stack.enter_context(
            io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)
        )
        if codecs and not stream.peek(1):
            raise EOFError("the file is empty")
        for codec in codecs:
            decompressed = stack.enter_context(DECOMPRESSORS[codec](stream))
            stream = stack.enter_context(io.BufferedReader(decompressed, _BUFFER_BYTES))
        yield stream
