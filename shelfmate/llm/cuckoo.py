"""A cuckoo filter over digests (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from __future__ import annotations

import struct
from array import array
from collections.abc import Collection

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 200
EMPTY_SLOT = 0

# Digest layout: 8 bytes reserved for sharding, 8 for the bucket hash, 2 for the fingerprint.
DIGEST_STRUCT_FORMAT = "<8xQH"


class CuckooFilter:
    """Stores a 16-bit fingerprint per digest in one of two candidate buckets.

    The bucket count must be a power of two. There are no false negatives, and the false positive
    rate is about 1 in 10,000.
    """

    def __init__(self, slots: bytes) -> None:
        self._slots = array("H", slots)
        self.buckets = len(self._slots) // SLOTS_PER_BUCKET

    @classmethod
    def of(cls, digests: Collection[bytes], num_buckets: int = 16) -> CuckooFilter:
        """Build a filter from `digests`, doubling `num_buckets` until they all fit."""
        while True:
            cuckoo_filter = cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))
            if all(map(cuckoo_filter.add, digests)):
                return cuckoo_filter
            num_buckets *= 2

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        bucket, fingerprint = self._locate(digest)
        return self._slot_holding(fingerprint, bucket, fingerprint) is not None

    def add(self, digest: bytes) -> bool:
        """Add a digest. Return False on overflow, which drops a fingerprint and requires a rebuild."""
        bucket, fingerprint = self._locate(digest)
        for eviction in range(MAX_EVICTIONS):
            slot = self._slot_holding(EMPTY_SLOT, bucket, fingerprint)
            if slot is not None:
                self._slots[slot] = fingerprint
                return True
            slot = (
                bucket * SLOTS_PER_BUCKET + (fingerprint + eviction) % SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
        return False

    def remove(self, digest: bytes) -> None:
        """Remove a digest, which must have been added previously."""
        bucket, fingerprint = self._locate(digest)
        self._slots[self._slot_holding(fingerprint, bucket, fingerprint)] = EMPTY_SLOT

    def _locate(self, digest: bytes) -> tuple[int, int]:
        bucket_hash, fingerprint = struct.unpack_from(DIGEST_STRUCT_FORMAT, digest)
        return bucket_hash % self.buckets, fingerprint or 1

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x9E3779B1 >> 8)) % self.buckets

    def _slot_holding(self, value: int, bucket: int, fingerprint: int) -> int | None:
        """Return the index of a slot containing `value` in either candidate bucket, or None."""
        for candidate in (bucket, self._other(bucket, fingerprint)):
            start = candidate * SLOTS_PER_BUCKET
            if value in self._slots[start : start + SLOTS_PER_BUCKET]:
                return self._slots.index(value, start)
        return None
