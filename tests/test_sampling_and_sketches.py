"""Repeatable sampling and the approximate feed summaries against exact answers."""

import zlib

from pyspark.sql import functions as F

from catalink.plans import feed, mapping


def test_sample_membership_is_crc32(spark, root):
    data = f"{root}/sf0.01"
    got = {(r.source, r.source_code) for r in mapping.sample_review_pairs(spark, data).collect()}
    cur = mapping.current_code_map(spark, data).collect()
    want = {(r.source, r.source_code) for r in cur
            if zlib.crc32(f"{r.source}|{r.source_code}".encode()) % 10000 < 500}
    assert got == want


def test_approx_items_per_store_within_bounds(spark, root):
    data = f"{root}/sf0.01"
    approx = {r.storecode: r.approx_items for r in feed.approx_items_per_store(spark, data).collect()}
    exact = {r[0]: r[1] for r in spark.read.parquet(f"{data}/feed_sightings.parquet").groupBy("storecode")
             .agg(F.count_distinct(F.trim("itemcode"))).collect()}
    assert set(approx) == set(exact)
    for s, n in exact.items():
        assert abs(approx[s] - n) <= (0.05 * n if n >= 100 else 5)


def test_approx_quantiles_are_real_prices_near_the_rank(spark, root):
    data = f"{root}/sf0.01"
    rows = spark.read.parquet(f"{data}/feed_sightings.parquet").dropDuplicates().where(F.col("mrp").isNotNull()) \
        .select(F.trim("category").alias("category"), F.col("mrp").cast("double").alias("mrp")).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.category, []).append(r.mrp)
    for r in feed.approx_price_quantiles(spark, data).collect():
        vals = sorted(groups[r.category])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in vals
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_match_classifier_held_out_accuracy(spark, root):
    from catalink.plans.classifier import learn_match_classifier

    rows = learn_match_classifier(spark, f"{root}/sf0.01").collect()
    held = [r for r in rows if r.held_out]
    assert held and all(0.0 <= r.p_same <= 1.0 for r in rows)
    accuracy = sum((r.p_same >= 0.5) == (r.label == 1) for r in held) / len(held)
    assert accuracy >= 0.85
