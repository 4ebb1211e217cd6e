"""Near-duplicate event listings by MinHash locality-sensitive hashing.

Each listing's description becomes a set of lower-cased words. Listings with identical sets
are collapsed first, so a description reposted many times is one item to the sketching step.
MinHash signatures are cut into bands; two sets become candidates when any band agrees, and
every candidate's exact Jaccard index is then computed from the sets themselves, so no pair
below the requested similarity is ever reported. Nearly all candidates are unlike, so each set takes
a small bitmap of its words into its buckets: bits that differ bound the Jaccard index from above, and
only pairs that can still reach the wanted similarity are kept and meet their words. The word sets are
stored once, since the bucketing, the exact check and the expansion to ids all read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.events import tokenize_descriptions
from tagtrail.session import store

BITMAP_LANES = 4


def word_sets(listings: DataFrame, min_words: int = 5) -> DataFrame:
    """``id, words``: each listing's distinct lower-cased description words, sorted."""
    words = F.array_sort(
        F.array_distinct(F.transform(tokenize_descriptions(F.col("description")), F.lower))
    )
    return listings.select("id", words.alias("words")).where(F.size("words") >= min_words)


def _signature(words, hashes: int):
    seeds = F.array(*[F.lit(s) for s in range(hashes)])
    return F.transform(
        seeds, lambda s: F.array_min(F.transform(words, lambda w: F.xxhash64(w, s)))
    )


def _bitmap(words):
    """Which of 256 bits the words' hashes set, as four 64-bit lanes."""
    def lane(i: int):
        def add(bits, h):
            bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(h, F.lit(64)).cast("int"))
            return F.when(F.pmod(F.shiftright(h, 6), F.lit(BITMAP_LANES)) == i, bits.bitwiseOR(bit)).otherwise(bits)

        return F.aggregate(F.transform(words, lambda w: F.xxhash64(w)), F.lit(0).cast("bigint"), add)

    return F.array(*[lane(i) for i in range(BITMAP_LANES)])


def _may_reach(min_similarity: float, a: str, b: str):
    """Whether two sets can be that similar, by the least number of words that only one of them has."""
    differing = F.greatest(
        sum(
            (F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(BITMAP_LANES)),
            F.lit(0),
        ),
        F.abs(F.col(f"{a}.size") - F.col(f"{b}.size")),
    )
    both = F.col(f"{a}.size") + F.col(f"{b}.size")
    return both - differing >= (both + differing) * (min_similarity - 1e-9)


def near_duplicate_listings(
    listings: DataFrame,
    min_similarity: float = 0.8,
    bands: int = 10,
    rows_per_band: int = 5,
    min_words: int = 5,
) -> DataFrame:
    """Pairs of different ids whose word sets have Jaccard index ``>= min_similarity``.

    With 10 bands of 5 hashes, a pair at similarity 0.9 becomes a candidate with
    probability above 0.9999 and one at 0.3 with probability under 0.03.
    Output: ``id_a < id_b``, exact ``similarity``.
    """
    sets = word_sets(listings, min_words).withColumn(
        "_set_key", F.sha2(F.to_json(F.col("words")), 256)
    )
    sets = store(sets, "word_sets")
    groups = store(
        sets.groupBy("_set_key").agg(F.min("id").alias("rep"), F.first("words").alias("words")),
        "distinct_word_sets",
    )
    members = sets.select("id", "_set_key").join(groups.select("_set_key", "rep"), "_set_key")
    sig = F.col("_signature")
    band_keys = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.struct(
            b.alias("band"),
            F.xxhash64(b, F.slice(sig, b * rows_per_band + 1, rows_per_band)).alias("bucket"),
        ),
    )
    # below a generator the signature is computed once, not again for each band
    signatures = F.explode(F.array(_signature(F.col("words"), bands * rows_per_band)))
    signed = groups.select(
        "rep", F.size("words").alias("size"), _bitmap(F.col("words")).alias("bits"), signatures.alias("_signature")
    )
    buckets = store(signed.select("rep", "size", "bits", F.inline(band_keys)), "word_set_buckets")
    candidates = (
        buckets.alias("x")
        .join(buckets.alias("y"), ["band", "bucket"])
        .where((F.col("x.rep") < F.col("y.rep")) & _may_reach(min_similarity, "x", "y"))
        .select(F.col("x.rep").alias("rep_a"), F.col("y.rep").alias("rep_b"))
        .distinct()
    )
    left = groups.select(F.col("rep").alias("rep_a"), F.col("words").alias("wa"))
    right = groups.select(F.col("rep").alias("rep_b"), F.col("words").alias("wb"))
    inter = F.size(F.array_intersect("wa", "wb"))
    union = F.size(F.array_union("wa", "wb"))
    similar = (
        candidates.join(left, "rep_a")
        .join(right, "rep_b")
        .select("rep_a", "rep_b", (inter / union).alias("similarity"))
        .where(F.col("similarity") >= min_similarity)
    )
    ma = members.select(F.col("rep").alias("rep_a"), F.col("id").alias("ia"))
    mb = members.select(F.col("rep").alias("rep_b"), F.col("id").alias("ib"))
    across = similar.join(ma, "rep_a").join(mb, "rep_b").select("ia", "ib", "similarity")
    within = (
        members.alias("p")
        .join(members.alias("q"), "rep")
        .where(F.col("p.id") < F.col("q.id"))
        .select(F.col("p.id").alias("ia"), F.col("q.id").alias("ib"), F.lit(1.0).alias("similarity"))
    )
    pairs = across.unionByName(within)
    return pairs.select(
        F.least("ia", "ib").alias("id_a"), F.greatest("ia", "ib").alias("id_b"), "similarity"
    )
