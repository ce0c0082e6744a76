"""Read lines from plain or compressed files, detecting the codec by magic bytes, not extension."""

import bz2
import codecs
import io
import re
import sys
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# File extensions that Spark's readers and event log use to identify a codec.
CODEC_EXTENSIONS = "bz2|deflate|gz|gzip|lz4|lzf|snappy|zst|zstd"

_CHUNK_BYTES = 64 * 1024
# Spark codec extension -> (magic byte pattern, decompressor factory).
_CODECS = {
    "gz": (rb"\x1f\x8b", lambda: zlib.decompressobj(wbits=31)),
    "deflate": (rb"\x78[\x9c\xda]", lambda: zlib.decompressobj()),
    "bz2": (rb"BZh[1-9](1AY&SY|\x17rE8P\x90)", lambda: bz2.BZ2Decompressor()),
    "zst": (rb"\x28\xb5\x2f\xfd", lambda: zstandard.ZstdDecompressor().decompressobj()),
}
# Magic bytes of the lz4, snappy and lzf stream formats that only Java libraries support.
_JAVA_CODEC_MAGIC = rb"LZ4Block|\x82SNAPPY|ZV[\x00\x01]"


def is_misnamed(file_name: str, header: bytes) -> bool:
    """Check whether the extension would make Spark skip or misread a file with this header."""
    extension_match = re.search(
        rf"\.({CODEC_EXTENSIONS}|_COPYING_)\Z", file_name, re.IGNORECASE
    )
    return (extension_match and extension_match[1]) != _detect_codec(header)


def read_line_batches(
    source: pa.NativeFile, allow_truncated: bool = False
) -> Iterator[list[str]]:
    """Yield batches of lines from a file, split the same way as Spark's text reader.

    A truncated compressed file raises ``OSError`` unless ``allow_truncated`` is set.
    """
    utf8_decoder = codecs.getincrementaldecoder("utf-8-sig")("replace")
    decoder = io.IncrementalNewlineDecoder(utf8_decoder, translate=True)
    remainder = ""
    for chunk in _decompress_chunks(source, allow_truncated):
        *lines, remainder = (remainder + decoder.decode(chunk)).split("\n")
        yield lines
    if remainder := remainder + decoder.decode(b"", final=True):
        yield [remainder.removesuffix("\n")]


def _detect_codec(header: bytes) -> str | None:
    return next(
        (name for name, (magic, _) in _CODECS.items() if re.match(magic, header)), None
    )


def _decompress_chunks(source: pa.NativeFile, allow_truncated: bool) -> Iterator[bytes]:
    first_chunk = source.read(_CHUNK_BYTES)
    chunks = chain([first_chunk], iter(partial(source.read, _CHUNK_BYTES), b""))
    if re.match(_JAVA_CODEC_MAGIC, first_chunk):
        raise OSError("lz4, snappy and lzf are not supported; use zstd, gzip or bzip2")
    if not (codec := _detect_codec(first_chunk)):
        yield from chunks
        return
    create_decompressor = _CODECS[codec][1]
    decompressor = create_decompressor()
    for chunk in chunks:
        while chunk:
            decompressor = create_decompressor() if decompressor.eof else decompressor
            try:
                yield decompressor.decompress(chunk)
            except (zlib.error, zstandard.ZstdError) as error:
                raise OSError(str(error)) from error
            chunk = decompressor.unused_data
    if not decompressor.eof and not allow_truncated:
        raise OSError("the compressed data breaks off")
