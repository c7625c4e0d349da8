"""What must not travel through the driver or be computed again for each step of a training run. Rows are invented."""

from datetime import datetime

from pyspark.ml.classification import GBTClassifier
from catalink.plans import classifier
from catalink.sources import tables


def test_training_reads_stored_features(spark, monkeypatch):
    monkeypatch.setattr(classifier, "GBTClassifier", lambda **options: GBTClassifier(**{**options, "maxIter": 1}))
    then = datetime(2024, 1, 1)
    texts = [(f"c{j}", f"ACME COLA {j} {100 * (j % 4)}ML") for j in range(20)]

    def table(schema, rows):
        names = schema.fieldNames()
        return spark.createDataFrame([tuple(row.get(c) for c in names) for row in rows], schema)

    reviewed = table(tables.REVIEWED_PAIRS, [dict(source="d", source_code=c, itemcode=i, verdict="same" if c == i else "different", reviewer="r", reviewed_at=then)
                                             for n, (c, _) in enumerate(texts) for i in (c, texts[n - 1][0])])
    party = table(tables.PARTY_ITEMS, [dict(source="d", source_code=c, itemdesc=t, listed_at=then) for c, t in texts])
    master = table(tables.MASTER_ITEMS, [dict(itemcode=c, itemdesc=t) for c, t in texts])
    scored = classifier.learn_matches(reviewed, party, master)
    assert "Join" not in scored._jdf.queryExecution().executedPlan().toString()
    assert scored.count() == 40
