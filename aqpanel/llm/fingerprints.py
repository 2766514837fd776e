"""Document fingerprints that keep a fixed fraction of all shingle hashes.

Which hashes are kept depends on the hash alone, not on the document, so fingerprints of texts of any
length can be compared, and two fingerprints give that of both texts together. A text may have no
hash in the fraction: its smallest one then stands for it, but says nothing about containment. All of
it is column expressions. Fingerprints that are used together must keep the same fraction.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_PATTERN = r"[\x20\x09-\x0D]+"
# One hash in so many is kept. Of texts with 10 shingles 6% have none among them, with 20 0.3%.
ONE_IN = 4


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once per row however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


def _in_fraction(hashes: Column, one_in: int) -> Column:
    limit = F.lit((1 << 63) // one_in * 2 - (1 << 63))
    return F.filter(hashes, lambda x: x < limit)


def _kept(hashes: Column, one_in: int) -> Column:
    """The fingerprint of a text with these hashes, of which there is at least one."""
    return let(_in_fraction(hashes, one_in), lambda few: F.when(F.size(few) > 0, F.array_sort(F.array_distinct(few)))
               .otherwise(F.array(F.array_min(hashes))))


def fingerprint(text: Column, size: int = 5, one_in: int = ONE_IN) -> Column:
    """The sorted distinct hashes of a text's `size`-word shingles that fall in the kept fraction.

    A-Z are not folded: texts that differ in case have different fingerprints. A text with fewer
    than `size` words has one shingle, the whole sequence. Texts whose hashes all fall outside the
    fraction keep their smallest one, so only texts without words, and null, have an empty one.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), lambda w: w != "")

    def shingles(h: Column) -> Column:
        last = F.greatest(F.size(h) - size, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(size))))

    return let(F.transform(words, lambda w: F.xxhash64(w)),
               lambda h: F.when(F.size(h) == 0, F.array().cast("array<bigint>")).otherwise(let(shingles(h), lambda s: _kept(s, one_in))))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles; 1 for two texts without words."""
    both = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - both
    return F.when(union == 0, F.lit(1.0)).otherwise(both / union)


def containment(a: Column, b: Column, one_in: int = ONE_IN) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 for a text without words.

    Null if none of the first text's hashes falls in the kept fraction, as nothing is known then.
    """
    both = F.struct(_in_fraction(a, one_in).alias("few"), b.alias("other"))
    share = let(both, lambda x: F.when(F.size(x["few"]) > 0, F.size(F.array_intersect(x["few"], x["other"])) / F.size(x["few"])))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(share)


def merged(a: Column, b: Column, one_in: int = ONE_IN) -> Column:
    """The fingerprint of two texts together."""
    return let(F.array_union(a, b), lambda both: F.when(F.size(both) == 0, both).otherwise(_kept(both, one_in)))


def as_text(a: Column) -> Column:
    """A fingerprint as a string: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")
