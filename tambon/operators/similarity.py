"""Exact set-similarity self-join (Jaccard) without comparing all pairs.

Prefix filtering: order the elements of every set by a global order (rare
elements first). Two sets with Jaccard >= t must share an element among
the first ``|A| - ceil(t*|A|) + 1`` elements of each. Candidate pairs are
therefore generated by an equi-join on those prefix elements only, within
the blocking columns, then verified exactly. No pair that reaches the
threshold is missed and no group is expanded into all of its pairs;
because rare elements come first, prefix lists per element stay short.

Any global order gives the right pairs, so rarity is counted by hash bucket
and kept as one byte a bucket: a string of fixed size that goes with the plan, so
that every set is put in order where it stands. Equal sets are compared once and
their ids put back at the end.

Candidates are compared by a bit signature while they are joined: signatures of
two sets differ in at most as many bits as the sets differ in elements. So pairs
that share a common element and little else are never stored or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tambon.session import materialize

#: Hash buckets in which elements are counted to put rare ones first.
BUCKETS = 1 << 16
#: Signature of a set: columns of 64 bits each.
SIGNATURE = ("_w0", "_w1", "_w2", "_w3")


def _bucket(element: Column) -> Column:
    return F.pmod(F.xxhash64(element), F.lit(BUCKETS)).cast("int")


def _rarity(sets: DataFrame, set_col: str) -> bytes:
    """A byte for each hash bucket, higher for buckets of frequent elements."""
    counts = sets.select(F.explode(set_col).alias("e")).groupBy(_bucket(F.col("e"))).count()
    ranks = bytearray(BUCKETS)
    for bucket, count in counts.collect():  # at most BUCKETS rows
        ranks[bucket] = min(255, int(8 * math.log2(count)))
    return bytes(ranks)


def _signature(set_col: str) -> list[Column]:
    """For each bit, whether an odd number of elements falls on it."""
    bits = F.transform(set_col, lambda x: F.pmod(F.xxhash64(x, F.lit(1)), F.lit(64 * len(SIGNATURE))))

    def word(k: int) -> Column:
        own = F.filter(bits, lambda b: F.shiftright(b, 6) == k)
        # a shift by more than 63 bits counts from 0 again
        return F.aggregate(own, F.lit(0).cast("long"), lambda w, b: w.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), b.cast("int"))))

    return [word(k).alias(name) for k, name in enumerate(SIGNATURE)]


def _candidates(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Pairs of sets that share a key and may reach the threshold by their sizes
    and signatures."""
    a, b = (prefixes.select("_k", *(F.col(c).alias(f"{c}{side}") for c in ("_r", "_n", *SIGNATURE))) for side in "ab")
    apart = sum((F.bit_count(F.col(f"{w}a").bitwiseXOR(F.col(f"{w}b"))) for w in SIGNATURE), F.lit(0))
    return a.join(b, "_k").where(
        (F.col("_ra") < F.col("_rb"))
        # length filter: Jaccard <= min/max of the sizes
        & (F.least("_na", "_nb") >= F.lit(threshold) * F.greatest("_na", "_nb") - 1e-9)
        # sets of that similarity differ in at most so many elements
        & (apart <= (F.col("_na") + F.col("_nb")) * ((1 - threshold) / (1 + threshold)) + 1e-6)
    ).select("_ra", "_rb").distinct()


def jaccard_self_join(
    df: DataFrame,
    id_col: str,
    set_col: str,
    threshold: float,
    block_cols: Sequence[str] = (),
) -> DataFrame:
    """Pairs (a, b), a < b by id, in the same block with Jaccard >= threshold.

    ``set_col`` holds an array of elements (strings). Returns
    ``a_{id}, b_{id}, similarity`` (double). Sets that are empty never pair.
    """
    blocks = list(block_cols)
    # written first: a filter on a computed array would compute it twice
    sets = materialize(df.select(id_col, *blocks, F.sort_array(F.array_distinct(set_col)).alias("_s")), "jaccard-sets")
    sets = sets.where(F.size("_s") > 0).dropna(subset=blocks or [id_col])
    # equal sets of a block stand behind one number; signatures are stored, or each element would compute them
    distinct = sets.groupBy(*blocks, "_s").agg(F.count("*").alias("_copies"))
    base = materialize(distinct.select("*", F.monotonically_increasing_id().alias("_r"), *_signature("_s")), "jaccard-distinct-sets")
    rarity = F.lit(_rarity(base, "_s"))
    ordered = F.sort_array(F.transform("_s", lambda x: F.struct(F.substring(rarity, _bucket(x) + 1, F.lit(1)).alias("f"), x.alias("e"))))
    n = F.size("_s")
    # the small epsilon keeps t*n from rounding above an exact integer
    prefix_len = n - F.ceil(F.lit(threshold) * n - 1e-9).cast("int") + 1
    prefixes = base.select("_r", *blocks, n.alias("_n"), *SIGNATURE, F.explode(F.slice(ordered, 1, prefix_len)).alias("_o"))
    # a block and an element as one number: what meets by chance is told apart below
    prefixes = materialize(prefixes.select("_r", "_n", *SIGNATURE, F.xxhash64(*blocks, "_o.e").alias("_k")), "jaccard-prefixes")
    cand = _candidates(prefixes, threshold)
    sa, sb = (base.select(*(F.col(c).alias(f"{c}{side}") for c in ("_r", "_s", *blocks))) for side in "ab")
    inter = F.size(F.array_intersect("_sa", "_sb"))
    union = F.size("_sa") + F.size("_sb") - inter
    together = cand.join(sa, "_ra").join(sb, "_rb")
    for c in blocks:
        together = together.where(F.col(f"{c}a") == F.col(f"{c}b"))
    similar = together.select("_ra", "_rb", (inter / union).cast("double").alias("similarity")).where(F.col("similarity") >= threshold)
    equal = base.where("_copies > 1").select(F.col("_r").alias("_ra"), F.col("_r").alias("_rb"), F.lit(1.0).alias("similarity"))
    members = sets.join(base.select("_r", "_s", *blocks), [*blocks, "_s"]).select("_r", id_col)
    x, y = F.col("_x"), F.col("_y")
    pairs = (
        similar.unionByName(equal)
        .join(members.select(F.col("_r").alias("_ra"), F.col(id_col).alias("_x")), "_ra")
        .join(members.select(F.col("_r").alias("_rb"), F.col(id_col).alias("_y")), "_rb")
        .where((x < y) | ((F.col("_ra") != F.col("_rb")) & (x > y)))
    )
    return pairs.select(F.least(x, y).alias(f"a_{id_col}"), F.greatest(x, y).alias(f"b_{id_col}"), "similarity")
