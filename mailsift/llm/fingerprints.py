"""Compact fingerprints for estimating text similarity, using only Spark SQL functions.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once: the high bits select a
bin, and each bin keeps its minimum hash. Empty bins are filled by optimal densification
(Shrivastava, 2017). Only the low bits of each bin are stored, and estimates are corrected for
random collisions (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    bit_count,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from mailsift.functions.common import bind_once, null_to_empty

_PROBES = 12


@dataclass(frozen=True)
class OnePermutationMinHash:
    """Builds fingerprints of `n_bins * bits` bits from lower-case word shingles."""

    n_bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16) or self.n_bins.bit_count() != 1:
            raise ValueError("n_bins must be a power of two, and bits one up to 16.")
        if self.n_bins * self.bits < 64:
            raise ValueError("A fingerprint needs at least 64 bits.")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text, packed into an array of 64-bit integers.

        A text shorter than the shingle size forms a single shingle. Null, empty and blank texts
        all produce the same empty shingle, so they match each other and no other text. Rows are
        processed independently: duplicate texts get identical fingerprints, and no other column
        is read or replaced.
        """
        return bind_once(bind_once(self.bin_minima(text), self.densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        lowest_bits = sum(1 << offset for offset in range(0, 64, self.bits))
        mask = lit(lowest_bits if self.bits > 1 else -1)

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            diff = any_diff = left_word.bitwiseXOR(right_word)
            for shift in range(1, self.bits):
                any_diff = any_diff.bitwiseOR(shiftrightunsigned(diff, shift))
            return bit_count(any_diff.bitwiseAND(mask))

        n_mismatches = aggregate(
            zip_with(left, right, count_mismatches), lit(0), lambda acc, x: acc + x
        )
        collision_prob = 0.5**self.bits
        return greatest(
            1 - n_mismatches / (self.n_bins * (1 - collision_prob)), lit(0.0)
        )

    def shingle_hashes(self, text: Column | str) -> Column:
        """Return one hash per shingle, including duplicates."""
        size = self.shingle_words

        def hash_shingles(words: Column) -> Column:
            starts = sequence(lit(0), greatest(F.size(words) - size, lit(0)))
            return transform(
                starts,
                lambda start: xxhash64(*(get(words, start + i) for i in range(size))),
            )

        return bind_once(
            regexp_extract_all(lower(null_to_empty(text)), lit(r"\S+"), 0),
            hash_shingles,
        )

    def bin_minima(self, text: Column | str) -> Column:
        """Return the minimum hash of each bin, or null for an empty bin.

        The hashes are sorted together with one sentinel per bin, the largest value in its range.
        The first value in each range is then the bin's minimum, or the sentinel if it is empty.
        """
        shift = 65 - self.n_bins.bit_length()
        low_mask = (1 << shift) - 1
        bins = sequence(lit(-self.n_bins // 2), lit(self.n_bins // 2 - 1))
        sentinels = transform(
            bins, lambda b: shiftleft(b.cast("bigint"), shift) + low_mask
        )

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            def is_bin_start(value: Column, idx: Column) -> Column:
                previous_bin = shiftright(get(sorted_hashes, idx - 1), shift)
                return ~shiftright(value, shift).eqNullSafe(previous_bin)

            return F.filter(sorted_hashes, is_bin_start)

        minima = bind_once(
            sort_array(concat(self.shingle_hashes(text), sentinels)), take_first_per_bin
        )
        return transform(minima, lambda x: when(x.bitwiseAND(low_mask) != low_mask, x))

    def densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its own probe sequence.

        Probe sequences are the same for all texts. After `_PROBES` misses, the search falls back
        to all bins in hash order. The fallback costs one step per non-empty bin and is only likely
        when there are few of them.
        """
        bin_indices = sequence(lit(0), lit(self.n_bins - 1))

        def fill_empty_bins(non_empty_bins: Column) -> Column:
            def densify_bin(bin_min: Column, idx: Column) -> Column:
                probes = [
                    pmod(F.hash(idx, lit(n)), lit(self.n_bins)) for n in range(_PROBES)
                ]
                sort_keys = transform(
                    non_empty_bins,
                    lambda b: xxhash64(idx, b).bitwiseAND(-self.n_bins) + b,
                )
                probes.append(
                    array_min(sort_keys).bitwiseAND(self.n_bins - 1).cast("int")
                )
                # Salt with the bin index so bins filled from one source get independent low bits.
                return xxhash64(
                    coalesce(bin_min, *(minima[probe] for probe in probes)), idx
                )

            return transform(minima, densify_bin)

        return bind_once(
            F.filter(bin_indices, lambda b: minima[b].isNotNull()), fill_empty_bins
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits

        def append_bits(acc: Column, value: Column) -> Column:
            return shiftleft(acc, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        return transform(
            sequence(lit(1), lit(self.n_bins), lit(bins_per_word)),
            lambda i: aggregate(
                F.slice(values, i, bins_per_word), lit(0).cast("bigint"), append_bits
            ),
        )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lower-case hexadecimal string."""
    hex_words = transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0"))
    return lower(array_join(hex_words, ""))
