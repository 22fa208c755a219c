"""Change capture and merges: predicates, pages, high-water marks, upserts."""

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

TEXT = "id string, v string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple("" if x is None else str(x) for x in t))


keys = st.lists(st.integers(min_value=0, max_value=40), unique=True, max_size=25)


def test_extract_pages_resumes_after_last_published_page(spark, scratch):
    from lakesync.plans.replication import extract_pages
    from lakesync.sinks.tables import publish_folder

    df = spark.createDataFrame([(k, f"v{k}") for k in range(1, 24)], "id long, v string")
    out = f"{scratch}/pages"
    # a run that stopped after publishing its first page
    first = df.where(F.col("id") <= 5).withColumn("_page_key", F.col("id"))
    publish_folder(spark, first, f"{out}/page=1")
    pages = extract_pages(spark, df, out, "id", size=5, after=0)
    got = sorted((r.page, r.id) for r in pages.collect())
    assert got == [((k - 1) // 5 + 1, k) for k in range(1, 24)]
    # the last page isn't full, so a second call reads the same pages
    assert sorted((r.page, r.id) for r in extract_pages(spark, df, out, "id", 5, 0).collect()) == got


def test_extract_pages_across_key_ranges(spark, scratch):
    from lakesync.plans.replication import extract_pages

    df = spark.range(1, 4001).select((F.col("id") * 7 % 4001).alias("id")).repartition(6)
    pages = extract_pages(spark, df, f"{scratch}/pages", "id", size=1000, after=0)
    assert sorted((r.page, r.id) for r in pages.collect()) == [((k - 1) // 1000 + 1, k) for k in range(1, 4001)]
    # every page is full, so a second call looks for more and finds none
    assert extract_pages(spark, df, f"{scratch}/pages", "id", 1000, 0).count() == 4000
    assert extract_pages(spark, df.where("id < 0"), f"{scratch}/none", "id").count() == 0
