"""Laws the reports promise, checked on the odd tables and on perturbed copies of them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tenantwatch import tables
from tenantwatch.plans import layers, requests
from tests.conftest import assert_same_rows, data_dir


def test_deduplicated_silver_has_one_row_per_request(spark):
    root = data_dir("odd")
    silver = layers.silver_deduplicated(spark, root)
    keys = tables.service_requests(spark, root).select("unique_key").distinct()
    assert silver.count() == keys.count() == silver.select("unique_key").distinct().count()
    problems = tables.maintenance_problems(spark, root).where(F.col("unique_key").isNotNull()).select("unique_key").distinct()
    validated = {r[0] for r in silver.where(F.col("validation") == 1).select("unique_key").collect()}
    assert validated == {r[0] for r in problems.join(keys, "unique_key").collect()}


def test_ranks_have_no_gaps_and_counts_add_up(spark):
    root = data_dir("odd")
    ranked = layers.borough_category_rank(spark, root).collect()
    by_borough = {}
    for r in ranked:
        by_borough.setdefault(r["borough"], []).append(r["rank"])
    for ranks in by_borough.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))
    assert sum(r["count"] for r in ranked) == layers.complaints_master(spark, root).count()
    silver = layers.complaints_silver(spark, root)
    yes = silver.where(F.col("top5_complaint_in_borough") == "Yes").groupBy("borough").agg(
        F.countDistinct("complaint_category").alias("n")
    )
    assert all(r["n"] <= 5 for r in yes.collect())


def test_monthly_shares_sum_to_one(spark):
    out = requests.monthly_category_trend(spark, data_dir("odd")).groupBy("month").agg(F.sum("share").alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in out.collect())


def test_normalized_silver_ignores_case_and_spaces(spark, scratch):
    src = data_dir("odd")
    root = os.path.join(scratch, "perturbed")
    sr = tables.service_requests(spark, src)
    flip = (F.col("unique_key") % 2 == 0)
    sr.withColumn("borough", F.when(flip, F.concat(F.lit("  "), F.lower("borough"), F.lit(" "))).otherwise(F.upper("borough"))).withColumn(
        "complaint_type", F.when(flip, F.upper("complaint_type")).otherwise(F.concat(F.lit(" "), F.col("complaint_type")))
    ).write.parquet(tables.table_path(root, "service_requests"))
    aff = tables.affordable_buildings(spark, src)
    aff.withColumn("borough", F.concat(F.lower("borough"), F.lit("  "))).write.parquet(tables.table_path(root, "affordable_buildings"))
    for name in ("maintenance_problems", "tax_lots"):
        tables.read_table(spark, src, name).write.parquet(tables.table_path(root, name))
    base = layers.silver_normalized(spark, src)
    perturbed = layers.silver_normalized(spark, root)
    assert perturbed.count() == layers.complaints_master(spark, src).count()
    assert_same_rows([tuple(r) for r in perturbed.collect()], [tuple(r) for r in base.collect()])


def test_typed_requests_keys_are_unique(spark):
    df = requests.typed_requests(spark, data_dir("odd"))
    assert df.count() == df.select("unique_key").distinct().count()


def test_owner_cluster_key_groups_spellings(spark):
    from tenantwatch.plans import lots

    # Made-up owner spellings of two owners, varying case, spacing, accents, punctuation and company form.
    names = ["Yarrow Properties Co.", "YARROW  PROPERTIES", " yarrow properties, llc", "Yárrow Properties Inc", "Riverstone Partners Trust", "RIVERSTONE PARTNERS"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    keys = [r[0] for r in df.select(lots.owner_cluster_key(F.col("n"))).collect()]
    assert len(set(keys[:4])) == 1 and len(set(keys[4:])) == 1 and keys[0] != keys[4]


def test_owner_name_clusters_cover_every_spelling(spark):
    from tenantwatch.plans import lots

    root = data_dir("odd")
    out = lots.owner_name_clusters(spark, root)
    spellings = tables.tax_lots(spark, root).where(F.col("ownername").isNotNull()).select("ownername").distinct()
    assert out.count() == spellings.count() == out.select("spelling").distinct().count()
    total = out.groupBy("cluster_key").agg(F.first("cluster_lots").alias("c"), F.sum("lots").alias("s")).collect()
    assert all(r["c"] == r["s"] for r in total)


def test_typing_errors_join_the_name_they_stand_for(spark):
    from tenantwatch.plans import lots

    # Made-up owners: a common name with one letter missing, added, wrong and moved, and names that only look alike.
    common = {"MARIGOLD HOUSING LLC": 9, "12 ELM STREET OWNERS": 9, "ALDER REALTY": 9, "BIRCH ESTATES": 3, "OAK CO": 9}
    errors = ["Marigold Housng", "MARIGOLLD HOUSING", "MARIGOLD HOUSINC", "MARIGODL HOUSING INC"]
    others = ["13 ELM STREET OWNERS", "ELDER REALTY", "BIRCH ESTATE", "OAKS", "MARIGOLD HOLDING", "", "MARIGOLD HSNG"]
    rows = [(name,) for name, n in common.items() for _ in range(n)] + [(name,) for name in errors + others] + [(None,)]
    found = {r["spelling"]: r for r in lots.cluster_owner_names(spark.createDataFrame(rows, "ownername string")).collect()}
    assert set(found) == {*common, *errors, *others}
    assert {found[name]["canonical_name"] for name in errors} == {"MARIGOLD HOUSING LLC"}
    assert found["Marigold Housng"]["cluster_lots"] == 13
    assert all(found[name]["canonical_name"] == name for name in [*common, *others])
