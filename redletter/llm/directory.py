"""The directory of an extendible hash index (Fagin, Nievergelt, Pippenger and Strong, 1979)."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, posexplode, shiftrightunsigned

from redletter.functions.planning import constant_array

# Limits the directory, and the per-prefix loads collected to the driver, to about a million rows.
MAX_DEPTH = 20

_BITS_PER_PASS = 10


@dataclass(frozen=True)
class Directory:
    """Maps a slot, the leading ``depth`` bits of a 64-bit key, to a bucket.

    A bucket of local depth ``d`` holds the keys that share a ``d``-bit prefix. It covers a
    contiguous key range, and ``2 ** (depth - d)`` adjacent slots point to it.
    """

    local_depths: tuple[int, ...] = (0,)

    @property
    def depth(self) -> int:
        """The global depth: the number of key bits used to select a slot."""
        return len(self.local_depths).bit_length() - 1

    def split_overfull(
        self, loads: Mapping[int, float], bits: int, capacity: float
    ) -> "Directory":
        """Split each bucket over ``capacity`` in two, doubling the directory if necessary.

        ``loads`` is keyed by prefixes of length ``bits``, so no bucket is split beyond that depth.
        """
        bucket_loads = Counter()
        for prefix, load in loads.items():
            bucket_loads[self._first_slot(prefix >> (bits - self.depth))] += load
        depths = [
            depth + (depth < bits and bucket_loads[self._first_slot(slot)] > capacity)
            for slot, depth in enumerate(self.local_depths)
        ]
        if max(depths) > self.depth:
            depths = [depth for depth in depths for _ in range(2)]
        return Directory(tuple(depths))

    def buckets(self) -> list[int]:
        """Return the bucket id of each slot, with buckets numbered in key order."""
        start_flags = (
            slot == self._first_slot(slot) for slot in range(1, len(self.local_depths))
        )
        return list(accumulate(start_flags, initial=0))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``slot`` with its ``bucket`` and ``local_depth``."""
        entries = arrays_zip(
            constant_array(self.buckets(), "INT").alias("bucket"),
            constant_array(self.local_depths, "INT").alias("local_depth"),
        )
        slots = spark.range(1, numPartitions=1).select(
            posexplode(entries).alias("slot", "entry")
        )
        return slots.select("slot", "entry.*")

    def _first_slot(self, slot: int) -> int:
        suffix_bits = self.depth - self.local_depths[slot]
        return slot >> suffix_bits << suffix_bits


def build_hash_directory(loads_df: DataFrame, capacity: float) -> Directory:
    """Start with one bucket and split until no bucket's total ``load`` exceeds ``capacity``.

    No single ``key`` may have a load above ``capacity``. Each scan supports up to ten doublings.
    """
    directory, bits = Directory(), 0
    while directory.depth == bits < MAX_DEPTH:
        bits = min(bits + _BITS_PER_PASS, MAX_DEPTH)
        load_by_prefix = dict(loads_df.groupBy(key_prefix(bits)).sum("load").collect())
        while (
            updated := directory.split_overfull(load_by_prefix, bits, capacity)
        ) != directory:
            directory = updated
    return directory


def key_prefix(bits: int) -> Column:
    """Return the leading ``bits`` of ``key``. Shifts twice because a shift by 64 is a no-op."""
    return shiftrightunsigned(shiftrightunsigned("key", 1), 63 - bits).cast("int")
