"""Word lists and numbers in compressed binary values.

A block of documents names its words once, in one value for each shard of a
word table, and gets one value with the answers back in the same order. That
keeps shuffles far below a row for each document and word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers as one value, small when most of them are.

    Numbers below 255 are a byte each. The bytes of the others follow, all first
    bytes, then all second ones and so on, which compresses better.
    """
    numbers = np.ascontiguousarray(numbers, "<u4")
    small = np.minimum(numbers, 255).astype(np.uint8)
    planes = numbers[small == 255].view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(np.uint32(len(numbers)).tobytes() + small.tobytes() + planes.tobytes())


def unpack_numbers(value: bytes) -> np.ndarray:
    data = zstandard.decompress(value)
    count = int(np.frombuffer(data, "<u4", 1)[0])
    numbers = np.frombuffer(data, np.uint8, count, 4).astype("<u4")
    planes = np.frombuffer(data, np.uint8, offset=4 + count).reshape(4, -1)
    numbers[numbers == 255] = np.ascontiguousarray(planes.T).view("<u4").ravel()
    return numbers


def pack_columns(*columns: np.ndarray) -> bytes:
    """Equally long columns of whole numbers from 0 on as one value, small when most of them are or come in long runs."""
    numbers = np.stack([c.astype("<u8") for c in columns])
    # All first bytes of a column, then all second ones and so on, each compressed by itself.
    planes = numbers.view(np.uint8).reshape(-1, numbers.shape[1], 8).swapaxes(1, 2).reshape(-1, numbers.shape[1])
    found = [zstandard.compress(p.tobytes()) if p.any() else b"" for p in planes]
    return np.array([numbers.shape[1], *map(len, found)], "<u4").tobytes() + b"".join(found)


def unpack_columns(value: bytes, columns: int) -> np.ndarray:
    """The columns as rows of one array."""
    count, *sizes = np.frombuffer(value, "<u4", 1 + 8 * columns).tolist()
    planes, at = np.zeros((8 * columns, count), np.uint8), 4 + 32 * columns
    for plane, size in zip(planes, sizes):
        if size:
            plane[:] = np.frombuffer(zstandard.decompress(value[at : at + size]), np.uint8)
            at += size
    return np.ascontiguousarray(planes.reshape(columns, 8, count).swapaxes(1, 2)).view("<u8")[:, :, 0]


def pack_words(words: list[str]) -> bytes:
    """A list of words as one value."""
    found = pa.array(words, pa.large_string())
    sizes = np.diff(np.frombuffer(found.buffers()[1], np.int64, len(words) + 1)).astype("<u4")
    text = found.buffers()[2]
    return zstandard.compress(np.uint32(len(words)).tobytes() + sizes.tobytes() + (text.to_pybytes() if text else b""))


def unpack_words(value: bytes) -> list[str]:
    data = zstandard.decompress(value)
    count = int(np.frombuffer(data, "<u4", 1)[0])
    offsets = np.concatenate([[0], np.cumsum(np.frombuffer(data, "<u4", count, 4), dtype=np.int64)])
    text = pa.py_buffer(data)[4 * count + 4 :]
    return pa.Array.from_buffers(pa.large_string(), count, [None, pa.py_buffer(offsets), text]).to_pylist()


def by_frequency(words: list[str], texts: list[np.ndarray]) -> tuple[list[str], np.ndarray, list[np.ndarray]]:
    """Give frequent words small numbers: the words in their new order, how often each comes, and the texts renumbered."""
    times = sum((np.bincount(codes, minlength=len(words)) for codes in texts), np.zeros(len(words), np.int64))
    order = np.argsort(-times, kind="stable")
    number = np.empty(len(order), "<u4")
    number[order] = np.arange(len(order))
    # The last item keeps numpy from reading the words as an array of letters.
    return np.array([*words, None], object)[order].tolist(), times[order], [number[codes] for codes in texts]


def by_shard(words: Iterable[str], shards: int) -> dict[int, list[int]]:
    """Deal words to shards by their hash; gives the places of each shard's words in ascending order."""
    dealt: dict[int, list[int]] = {}
    for place, word in enumerate(words):
        dealt.setdefault(zlib.crc32(word.encode()) % shards, []).append(place)
    return dealt


def pack_places(places: list[int]) -> bytes:
    """Ascending numbers as one value, by the steps between them."""
    return pack_numbers(np.diff(np.array(places, np.int64), prepend=0))


def unpack_places(value: bytes) -> np.ndarray:
    return np.cumsum(unpack_numbers(value), dtype=np.int64)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of `values` end to end, and where each ends: run i has `sizes[i]` values from `starts[i]` on."""
    ends = np.cumsum(sizes[picks], dtype=np.int64)
    place = np.repeat(starts[picks] - (ends - sizes[picks]), sizes[picks])
    place += np.arange(len(place))
    return values[place], ends
