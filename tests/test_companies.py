"""Manufacturer names by hand. The names are made up for the test."""

from catalink.plans.companies import company_names


def test_spellings_of_one_company(spark):
    feed = [("Golden Foods Pvt Ltd", "1"), ("GOLDEN  FOODS", "1 "), ("GOLDEN FOODS", "2"), ("Goldn Foods", "3"), ("Quartz Mills", "4"), (" ", "5"), (None, "6"), ("LTD", "7")]
    master = [("Golden Foods Industries",), ("NA",), (" na ",), (None,), ("",), ("River Water",)]
    got = company_names(spark.createDataFrame(feed, "manufacture string, itemcode string"), spark.createDataFrame(master, "company string"), 0.7)
    rows = {r.name: r for r in got.collect()}
    assert set(rows) == {"GOLDEN FOODS", "GOLDN FOODS", "QUARTZ MILLS"}
    assert rows["GOLDEN FOODS"][1:4] == (["GOLDEN  FOODS", "GOLDEN FOODS", "Golden Foods Pvt Ltd"], 2, "GOLDEN FOODS")
    assert round(rows["GOLDEN FOODS"].score, 12) == 1
    assert rows["GOLDN FOODS"].company == "GOLDEN FOODS" and rows["QUARTZ MILLS"].company is None
