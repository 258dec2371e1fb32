"""Jaccard similarity predicates for sets of hashes, as column expressions.

A set's *signature* is a struct of its `size` and the words of its parity sketch, in which each element flips one
bit. Common elements cancel out, so the Hamming distance between two sketches is a lower bound on the size of their
sets' symmetric difference.
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

PARITY_WORDS = [f"parity_{word}" for word in range(16)]
PARITY_BITS = 64 * len(PARITY_WORDS)


def as_ratio(threshold: float) -> tuple[int, int]:
    """Return the threshold as (numerator, denominator), so rounding cannot drop a pair exactly at the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    return Fraction(str(threshold)).as_integer_ratio()


def sketch_hamming_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between the parity sketches of two signatures."""
    return sum(F.bit_count(left[word].bitwiseXOR(right[word])) for word in PARITY_WORDS)


def may_be_similar(left: Column, right: Column, threshold: float) -> Column:
    """Prefilter a pair of signatures. False only if their sets' Jaccard similarity is provably below the threshold."""
    numerator, denominator = as_ratio(threshold)
    min_difference = F.greatest(
        sketch_hamming_distance(left, right), F.abs(left["size"] - right["size"])
    )
    return min_difference * (denominator + numerator) <= (
        left["size"] + right["size"]
    ) * (denominator - numerator)


def meets_jaccard_threshold(
    intersection_size: Column, total_size: Column, threshold: float
) -> Column:
    """Check the Jaccard threshold exactly, given the intersection size and the sum of the two set sizes."""
    numerator, denominator = as_ratio(threshold)
    return (
        intersection_size.cast("long") * (denominator + numerator)
        >= total_size * numerator
    )
