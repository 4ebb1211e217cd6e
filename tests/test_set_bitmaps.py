"""Word set bitmaps rule out unlike pairs before their words are compared."""

from pyspark.sql import functions as F

from tagtrail.operators import similarity


def test_bitmaps_drop_unlike_sets_and_no_similar_ones(spark):
    texts = [[f"w{i}" for i in range(a, a + 40)] for a in (0, 2, 4, 9, 500)]
    sets = spark.createDataFrame(enumerate(texts), "id int, words array<string>").select(
        "id", "words", F.size("words").alias("size"), similarity._bitmap(F.col("words")).alias("bits")
    )
    pairs = sets.alias("x").join(sets.alias("y"), F.col("x.id") < F.col("y.id"))
    kept = {(r[0], r[1]) for r in pairs.where(similarity._may_reach(0.8, "x", "y")).select("x.id", "y.id").collect()}
    alike = {
        (i, j) for i, a in enumerate(texts) for j, b in enumerate(texts)
        if i < j and len({*a} & {*b}) >= 0.8 * len({*a} | {*b})
    }
    assert alike <= kept and not any(4 in pair for pair in kept)
