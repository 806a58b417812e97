"""Document fingerprints by one-permutation MinHash.

Every shingle of five words is hashed once.  The top bits of the hash choose
one of 128 bins, and each bin keeps its smallest hash.  An empty bin borrows
from a filled one, which it picks by a random order of its own that is the
same for all documents (optimal densification).  The fingerprint stores the
low-order byte of every bin as hex text.

Equal texts have equal fingerprints.  A null text counts as empty; all texts
without words share the empty fingerprint, which is unlike any other.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyedflow.llm.common import let, shingle_hashes

BIN_BITS = 7
BINS = 1 << BIN_BITS
LOW_BITS = 8
LOW_MASK = (1 << LOW_BITS) - 1
# Bins an empty bin tries in turn before it ranks all filled ones.
PROBES = 8


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: two hex digits per bin, or empty text."""

    def bin_of(x: Column) -> Column:
        # Signed, so that bins follow the order of the sorted hashes.
        return F.shiftright(x, 64 - BIN_BITS)

    def filled(ordered: Column) -> Column:
        # Sorted hashes group by bin, so the first of each bin is its minimum.
        return F.filter(ordered, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(ordered, i - 1))))

    def last_resort(smallest: Column, i: Column) -> Column:
        # Order the filled bins by a hash of (empty bin, filled bin); the low
        # byte of the winner is the borrowed value itself.
        return F.array_min(
            F.transform(
                smallest,
                lambda x: F.xxhash64(i, bin_of(x)).bitwiseAND(F.lit(~LOW_MASK)).bitwiseOR(x.bitwiseAND(F.lit(LOW_MASK))),
            )
        )

    def dense(smallest: Column) -> Column:
        def fill(slots: Column) -> Column:
            def value(own: Column, i: Column) -> Column:
                return F.coalesce(own, *[F.get(slots, F.get(probe, i)) for probe in probes], last_resort(smallest, i))

            return F.transform(slots, value)

        def by_bin(bins: Column) -> Column:
            every = F.sequence(F.lit(-BINS // 2).cast("bigint"), F.lit(BINS // 2 - 1).cast("bigint"))
            return F.transform(every, lambda i: F.get(smallest, (F.array_position(bins, i) - 1).cast("int")))

        return F.when(F.size(smallest) == BINS, smallest).otherwise(let(let(F.transform(smallest, bin_of), by_bin), fill))

    order = random.Random(BINS)
    probes = [F.array(*map(F.lit, order.sample(range(BINS), BINS))) for _ in range(PROBES)]
    digits = F.array(*[F.lit(f"{v:02x}") for v in range(1 << LOW_BITS)])

    def packed(smallest: Column) -> Column:
        low = F.transform(dense(smallest), lambda x: F.get(digits, x.bitwiseAND(F.lit(LOW_MASK)).cast("int")))
        return F.when(F.size(smallest) > 0, F.array_join(low, "")).otherwise(F.lit(""))

    return let(let(F.sort_array(shingle_hashes(text)), filled), packed)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of two fingerprinted texts.

    Two unequal minima agree in their low byte by chance once in 256 times;
    the estimate subtracts that share.
    """
    differing = F.lit(0)
    for at in range(0, BINS * 2, 16):
        # Eight bins at a time: fold each byte of the exclusive or into one bit.
        x, y = (F.conv(F.substring(v, at + 1, 16), 16, -10).cast("bigint") for v in (a, b))
        bits = x.bitwiseXOR(y)
        for shift, mask in ((4, 0x0F0F0F0F0F0F0F0F), (2, 0x0303030303030303), (1, 0x0101010101010101)):
            bits = let(bits, lambda v: v.bitwiseOR(F.shiftrightunsigned(v, shift)).bitwiseAND(F.lit(mask)))
        differing = differing + F.bit_count(bits)
    same = F.lit(BINS) - differing
    chance = 1.0 / (1 << LOW_BITS)
    estimate = F.greatest(F.lit(0.0), (same / F.lit(float(BINS)) - chance) / (1 - chance))
    return F.when(a == b, F.lit(1.0)).when((a == "") | (b == ""), F.lit(0.0)).otherwise(estimate)
