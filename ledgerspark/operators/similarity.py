"""An exact similarity join on character trigrams.

With every text's trigrams ordered rarest first, two texts that are similar enough must share one trigram among their
first few, two among one more, and so on (prefix filtering: Chaudhuri, Ganti and Kaushik 2006; Wang, Li and Feng 2012).
Texts are signed with single trigrams, and a signature is lengthened wherever that costs fewer rows than pairing all
who bear it. Texts with a signature in common are compared over their whole trigram sets. No pair is missed.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.joins import join_summary, union_all
from ledgerspark.sources.scratch import checkpoint

MAX_SIGNATURE_LENGTH = 3


def find_similar_pairs(
    texts: DataFrame, group: str, text: str, threshold: Decimal
) -> DataFrame:
    """Pairs `first` < `second` of a group's texts whose trigram sets reach the Jaccard `similarity` threshold."""
    shared = (
        f"size(array_intersect({_trigrams_sql('first')}, {_trigrams_sql('second')}))"
    )
    return (
        find_candidate_pairs(texts, group, text, threshold)
        .distinct()
        # The one-row generator keeps the costly filter from being pushed ahead of the de-duplication.
        .selectExpr("*", f"explode(array({shared})) AS shared")
        .filter(f"shared * (1 + {threshold}) >= {threshold} * sizes")
        .selectExpr(group, "first", "second", "shared / (sizes - shared) AS similarity")
    )


def find_candidate_pairs(
    texts: DataFrame, group: str, text: str, threshold: Decimal
) -> DataFrame:
    """The pairs that `similar_pairs` has to compare, once per signature that they share, and their summed `sizes`."""
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    distinct = checkpoint(
        texts.selectExpr(group, f"{text} AS text")
        .filter("length(text) >= 3")
        .distinct()
    )
    signed = _build_signatures(
        checkpoint(_sort_trigrams_by_frequency(distinct, group)), group, threshold
    )
    return (
        signed.filter("is_smaller")
        .alias("a")
        .join(signed.filter("NOT is_smaller").alias("b"), [group, "signature"])
        .filter("(a.size, a.text) < (b.size, b.text)")
        .filter(
            f"least(a.size - a.skipped, b.size - b.skipped) * (1 + {threshold}) >= {threshold} * (a.size + b.size)"
        )
        .selectExpr(
            group,
            "least(a.text, b.text)",
            "greatest(a.text, b.text)",
            "a.size + b.size",
        )
        .toDF(group, "first", "second", "sizes")
    )


def _trigrams_sql(text: str) -> str:
    return f"array_distinct(regexp_extract_all({text}, '(?s)(?=(...)).'))"


def _sort_trigrams_by_frequency(texts: DataFrame, group: str) -> DataFrame:
    trigrams = texts.selectExpr(
        group, "text", f"explode({_trigrams_sql('text')}) AS trigram"
    )
    counts = trigrams.groupBy(group, "trigram").agg(F.count("*").alias("texts"))
    in_order = F.sort_array(F.collect_list(F.struct("texts", "trigram")))["trigram"]
    counted = join_summary(trigrams, counts, [group, "trigram"], "inner")
    return counted.groupBy(group, "text").agg(in_order.alias("grams"))


def _build_signatures(texts: DataFrame, group: str, threshold: Decimal) -> DataFrame:
    """Each text's signatures as the smaller of a pair, which must share more of its trigrams, and as the larger.

    `spare` is how many trigrams a text may leave unshared, and `skipped` how many it does if the signature's are the
    rarest shared ones. A text that needs no more shared trigrams than a crowded signature has also keeps that one.
    """
    needed = f"IF(is_smaller, ceil(2 * {threshold} * size / (1 + {threshold})), ceil({threshold} * size))"
    crowded = texts.selectExpr(
        group,
        "text",
        "size(grams) AS size",
        "explode(array(true, false)) AS is_smaller",
    )
    crowded = crowded.selectExpr(
        "*", f"int(size - {needed}) AS spare", "0 AS skipped", "0L AS signature"
    )
    columns, settled = crowded.columns, []
    for length in range(1, MAX_SIGNATURE_LENGTH + 1):
        signed = (
            crowded.join(texts, [group, "text"])
            .withColumn("skipped", F.explode(F.sequence("skipped", "spare")))
            .filter(f"skipped + {length} <= size")
            .withColumn(
                "signature",
                F.expr(f"xxhash64(signature, grams[skipped + {length - 1}])"),
            )
            .select(*columns)
        )
        if length < MAX_SIGNATURE_LENGTH:
            pairs = "double(count_if(is_smaller)) * (count_if(NOT is_smaller) - 1)"
            costs = signed.groupBy(group, "signature").agg(
                F.expr(f"{pairs} > sum(spare - skipped + 1) AS is_crowded")
            )
            judged = checkpoint(
                join_summary(signed, costs, [group, "signature"], "inner")
            )
            crowded = judged.filter("is_crowded")
            signed = judged.filter(f"NOT is_crowded OR size - spare <= {length}")
        settled.append(signed.select(*columns))
    return union_all(settled)
