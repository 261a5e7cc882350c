"""A cuckoo filter over 64-bit hashes, with array operations."""

from __future__ import annotations

import numpy as np

SLOTS = 4
TRIES = 200


class CuckooFilter:
    """Answers "surely not present" or "maybe present", and forgets on request.

    Each hash leaves a 16-bit mark in one of two buckets of four slots. When
    a table is full, another of twice the size is added. Only hashes that
    were added may be removed, once for each time they were added.
    """

    def __init__(self, data: bytes | None = None, buckets: int = 1024):
        self.tables: list[np.ndarray] = []
        while data:
            size = int.from_bytes(data[:8], "little")
            self.tables.append(np.frombuffer(data[8 : 8 + size], np.uint16).reshape(-1, SLOTS).copy())
            data = data[8 + size :]
        self.buckets = buckets

    def to_bytes(self) -> bytes:
        return b"".join(t.nbytes.to_bytes(8, "little") + t.tobytes() for t in self.tables)

    @staticmethod
    def _places(hashes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = (hashes >> np.uint64(48)).astype(np.uint16)
        return np.maximum(marks, 1), (hashes & np.uint64(len(table) - 1)).astype(np.int64)

    @staticmethod
    def _other(marks: np.ndarray, bucket: np.ndarray, table: np.ndarray) -> np.ndarray:
        return bucket ^ (marks.astype(np.int64) * 0x5BD1E995 & (len(table) - 1))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), bool)
        for table in self.tables:
            marks, one = self._places(hashes, table)
            two = self._other(marks, one, table)
            found |= (table[one] == marks[:, None]).any(axis=1) | (table[two] == marks[:, None]).any(axis=1)
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Add distinct hashes."""
        while len(hashes):
            free = SLOTS * len(self.tables[-1]) * 0.9 - np.count_nonzero(self.tables[-1]) if self.tables else 0
            if free < 1:
                size = max(self.buckets, 2 * len(self.tables[-1]) if self.tables else 0)
                self.tables.append(np.zeros((size, SLOTS), np.uint16))
                continue
            trial = self.tables[-1].copy()
            if self._insert(trial, hashes[: int(free)]):
                self.tables[-1], hashes = trial, hashes[int(free) :]
            else:
                self.tables.append(np.zeros((2 * len(trial), SLOTS), np.uint16))

    def _insert(self, table: np.ndarray, hashes: np.ndarray) -> bool:
        marks, bucket = self._places(hashes, table)
        for turn in range(TRIES):
            # One mark for each bucket at a time, so that no two take a slot.
            bucket_now, first = np.unique(bucket, return_index=True)
            empty = table[bucket_now] == 0
            has_room = empty.any(axis=1)
            slot = np.where(has_room, empty.argmax(axis=1), turn % SLOTS)
            pushed = table[bucket_now, slot]
            # In the first turn a mark without room tries its other bucket.
            put = has_room if turn == 0 else np.ones(len(slot), bool)
            table[bucket_now[put], slot[put]] = marks[first[put]]
            waiting = np.ones(len(marks), bool)
            waiting[first[put]] = False
            moved = put & ~has_room
            marks = np.concatenate([marks[waiting], pushed[moved]])
            bucket = np.concatenate([bucket[waiting], bucket_now[moved]])
            if not len(marks):
                return True
            tried = np.concatenate([~has_room[np.searchsorted(bucket_now, bucket[: waiting.sum()])], np.ones(moved.sum(), bool)])
            bucket = np.where(tried, self._other(marks, bucket, table), bucket)
        return False

    def remove(self, hashes: np.ndarray) -> None:
        for value in hashes:
            for table in self.tables:
                marks, one = self._places(np.array([value], np.uint64), table)
                for bucket in (one[0], self._other(marks, one, table)[0]):
                    slots = np.flatnonzero(table[bucket] == marks[0])
                    if slots.size:
                        table[bucket, slots[0]] = 0
                        break
                else:
                    continue
                break
