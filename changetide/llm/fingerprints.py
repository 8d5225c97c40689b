"""Document fingerprints using one-permutation MinHash, implemented as native Spark expressions.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum hash
(Li, Owen and Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava, 2017): each
copies the first non-empty bin in its own random probe order. Only a few low-order bits are stored
per bin, and similarity estimates correct for the resulting chance collisions (Li and König, 2010).

Fingerprints are computed row by row, so there is no shuffle and no key skew.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    bit_count,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from changetide.functions.columns import ColumnOrName
from changetide.llm.corpus import sanitize_text

_DIRECT_PROBES = 24


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints (128 bytes by default). Only fingerprints with the same settings are comparable."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill whole 64-bit words, with 16 bits at most"
            )

    def of(self, text: ColumnOrName) -> Column:
        """Return the fingerprint of the full text as an array of packed 64-bit words.

        Text is split on ASCII whitespace and is case-sensitive. A text shorter than ``shingle_words`` is
        one shingle, so null, empty and blank texts share a fingerprint that no other text has.
        """
        return _let(self._minima(self._shingle_hashes(text)), self._packed)

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints. Return null if either is null."""
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(xor: Column) -> Column:
            folded = reduce(
                Column.bitwiseOR,
                (shiftrightunsigned(xor, shift) for shift in range(self.bits)),
            )
            return bit_count(folded.bitwiseAND(lit(low_bit_mask).cast("long")))

        mismatches = aggregate(
            zip_with(left, right, lambda a, b: count_mismatches(a.bitwiseXOR(b))),
            lit(0),
            operator.add,
        )
        return when(
            mismatches.isNotNull(),
            greatest(1 - mismatches / (self.bins * (1 - 2.0**-self.bits)), lit(0.0)),
        )

    def _shingle_hashes(self, text: ColumnOrName) -> Column:
        def hash_shingles(words: Column) -> Column:
            starts = sequence(
                lit(0), greatest(size(words) - self.shingle_words, lit(0))
            )
            offsets = range(self.shingle_words)
            return transform(
                starts,
                lambda start: xxhash64(
                    *(get(words, start + offset) for offset in offsets)
                ),
            )

        words = array_remove(split(sanitize_text(text), r"[\x20\x09-\x0D]+"), "")
        return _let(transform(words, lambda word: xxhash64(word)), hash_shingles)

    def _minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash, or null if empty. A max-value sentinel sorts first in each empty bin."""
        shift = 65 - self.bins.bit_length()
        bin_max = 2**shift - 1
        sentinels = sequence(lit(-self.bins // 2), lit(self.bins // 2 - 1)).cast(
            "array<long>"
        )
        sentinels = transform(
            sentinels, lambda bin_idx: shiftleft(bin_idx, shift) + bin_max
        )

        def first_per_bin(sorted_hashes: Column) -> Column:
            def is_first_in_bin(value: Column, i: Column) -> Column:
                return (i == 0) | (
                    shiftright(value, shift) != shiftright(sorted_hashes[i - 1], shift)
                )

            return F.filter(sorted_hashes, is_first_in_bin)

        minima = _let(sort_array(concat(hashes, sentinels)), first_per_bin)
        return transform(
            minima, lambda value: when(value.bitwiseAND(bin_max) != bin_max, value)
        )

    def _packed(self, minima: Column) -> Column:
        """Densify and bit-pack. Hashing in the bin index makes bins with the same donor collide independently."""
        bins_per_word = 64 // self.bits

        def densify_and_truncate(nonempty_bins: Column) -> Column:
            def hash_bin(value: Column, i: Column) -> Column:
                return xxhash64(
                    coalesce(value, *self._donors(minima, nonempty_bins, i)), i
                ).bitwiseAND(2**self.bits - 1)

            return transform(minima, hash_bin)

        def pack_word(values: Column, word_idx: Column) -> Column:
            word_values = F.slice(values, word_idx * bins_per_word + 1, bins_per_word)
            zero = lit(0).cast("long")
            return aggregate(
                word_values,
                zero,
                lambda acc, value: shiftleft(acc, self.bits).bitwiseOR(value),
            )

        nonempty_bins = F.filter(
            sequence(lit(0), lit(self.bins - 1)), lambda i: minima[i].isNotNull()
        )
        word_indices = sequence(lit(0), lit(self.bins // bins_per_word - 1))
        return _let(
            _let(nonempty_bins, densify_and_truncate),
            lambda values: transform(word_indices, lambda i: pack_word(values, i)),
        )

    def _donors(
        self, minima: Column, nonempty_bins: Column, bin_idx: Column
    ) -> list[Column]:
        """Return a bin's candidate fill values: random probes, then the non-empty bin with the lowest random rank.

        SQL has no early-exit loop. The ranking fallback bounds the probing for texts that fill very few
        bins, which is also when ranking is cheap.
        """
        probe_hashes = (
            xxhash64(bin_idx, lit(-attempt)) for attempt in range(1, _DIRECT_PROBES + 1)
        )
        probes = [
            minima[probe_hash.bitwiseAND(self.bins - 1).cast("int")]
            for probe_hash in probe_hashes
        ]
        ranked = transform(
            nonempty_bins,
            lambda donor: xxhash64(bin_idx, donor).bitwiseAND(-self.bins) + donor,
        )
        return [
            *probes,
            minima[array_min(ranked).bitwiseAND(self.bins - 1).cast("int")],
        ]


def fingerprint_documents(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Return ``doc_id, fingerprint`` for every input row.

    Null text is treated as empty, and long texts are not truncated. Equal texts have equal
    fingerprints regardless of id. Other columns are ignored, and empty input yields empty output.
    """
    return docs.select("doc_id", fingerprinter.of("text").alias("fingerprint"))


def as_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda it would be re-evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]
