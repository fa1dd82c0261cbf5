"""Jobs whose exact output is open: placement, approximate counts, generated rows, task tags."""

from pyspark.sql import functions as F

from keyflux.operators.journeys import next_within
from keyflux.operators.sketches import approx_distinct_per_window
from keyflux.plans import batch
from tests.conftest import data_dir


def test_spread_rows_even_and_whole(spark):
    folder = data_dir("sf0.1")
    out = batch.spread_rows(spark, folder)
    counts = out.groupBy("partition_id").count().toPandas()
    assert sorted(counts["partition_id"]) == list(range(64))
    mean = counts["count"].mean()
    assert mean >= 1000 and (abs(counts["count"] - mean) <= 0.05 * mean).all()
    views = spark.read.parquet(f"{folder}/page_views.parquet").select("view_id", "user_name")
    assert out.drop("partition_id").exceptAll(views).count() == 0
    assert views.exceptAll(out.drop("partition_id")).count() == 0


def test_partition_by_key_keeps_users_together(spark):
    out = batch.partition_by_user(spark, data_dir("odd"))
    per_user = out.groupBy("user_name").agg(F.countDistinct("partition_id").alias("p"),
                                            F.min("partition_id").alias("lo"), F.max("partition_id").alias("hi"))
    assert per_user.filter("p > 1 or lo < 0 or hi >= 64").count() == 0
    assert out.filter("user_name is null").select("partition_id").distinct().count() <= 1
    assert out.count() == spark.read.parquet(f"{data_dir('odd')}/page_views.parquet").count()


def test_gather_single_partition(spark):
    out = batch.gather_single_partition(spark, data_dir("odd"))
    assert out.select("partition_id").distinct().collect() == [(0,)]


def test_readings_repartition_branches(spark):
    out = batch.readings_repartition(spark, data_dir("sf0.1"))
    pdf = out.toPandas()
    valid = batch.readings(spark, data_dir("sf0.1")).count()
    for branch in ("spread", "by_key", "single"):
        assert (pdf["branch"] == branch).sum() == valid
    spread = pdf[pdf["branch"] == "spread"]["partition_id"].value_counts()
    assert sorted(spread.index) == list(range(16))
    assert (abs(spread - spread.mean()) <= 0.05 * spread.mean()).all()
    by_key = pdf[pdf["branch"] == "by_key"].groupby("sensor_id")["partition_id"].nunique()
    assert (by_key == 1).all()
    assert set(pdf[pdf["branch"] == "single"]["partition_id"]) == {0}


def test_worker_tags_are_task_indexes(spark):
    out = batch.worker_tagged_readings(spark, data_dir("odd")).toPandas()
    assert len(out) == batch.readings(spark, data_dir("odd")).count()
    tasks = batch.readings(spark, data_dir("odd")).rdd.getNumPartitions()
    assert out["worker"].between(0, tasks - 1).all()
    assert (out["sensor_text"] == out["sensor_text"].str.strip()).all()


def test_approximate_visitors_within_bounds(spark):
    folder = data_dir("sf0.1")
    est = batch.approx_unique_visitors_per_url_window(spark, folder)
    v = spark.read.parquet(f"{folder}/page_views.parquet").filter("url is not null and user_name is not null")
    exact = (v.groupBy("url", F.window(F.timestamp_millis("event_ms"), "1 hour").start.alias("window_start"))
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("user_name").alias("x")))
    m = est.join(exact, ["url", "window_start"], "full").toPandas()
    assert m["views"].notna().all() and m["x"].notna().all()
    assert (m["views"] == m["n"]).all()
    err = (m["visitors_est"] - m["x"]).abs()
    assert (err <= (0.1 * m["x"]).clip(lower=1)).mean() >= 0.99
    assert (err[m["x"] >= 100] <= 0.2 * m["x"][m["x"] >= 100]).all()
    assert (m["visitors_est"] >= 1).all()


def test_generated_clicks_repeatable_and_uniform(spark):
    folder = data_dir("sf0.01")
    a = batch.generate_clicks(spark, folder, rows=200_000, seed=11)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = batch.generate_clicks(spark, folder, rows=200_000, seed=11)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    c = batch.generate_clicks(spark, folder, rows=200_000, seed=12)
    assert c.join(a, ["click_id", "user"]).count() < 0.5 * 200_000
    pdf = a.toPandas()
    assert sorted(pdf["click_id"]) == list(range(200_000))
    assert (pdf["event_ms"] == 1709510400000 + 1000 * pdf["click_id"]).all()
    views = spark.read.parquet(f"{folder}/page_views.parquet")
    for col, src in (("user", "user_name"), ("url", "url")):
        k = views.select(src).dropna().distinct().count()
        counts = pdf[col].value_counts()
        assert len(counts) == k
        mean = 200_000 / k
        assert (abs(counts - mean) <= 5 * mean ** 0.5).all()


def test_sketches_of_small_groups_stay_small(spark):
    rows = spark.range(200).selectExpr("id % 100 as page", "if(id < 100, '', 'ann') as user", "timestamp_seconds(0) as at")
    out = approx_distinct_per_window(rows, "page", "user", "at")
    assert {(r.views, r.visitors_est) for r in out.collect()} == {(2, 2.0)}
    # A dense sketch in every row of a hash table would take kilobytes for each group.
    assert "ObjectHashAggregate" in out._jdf.queryExecution().executedPlan().toString()


def test_next_page_within_a_gap_across_stretches_of_time(spark):
    day = 86_400_000
    # Made-up views around midnight, where a new stretch begins; one has no time.
    rows = [("a", day - 5, 1, "x"), ("a", day + 5, 2, "y"), ("a", day + 1_800_005, 3, "x"), ("a", day + 3_600_006, 4, "y"),
            ("a", None, 5, "x"), ("b", day, 6, "x")]
    views = spark.createDataFrame(rows, "user string, at bigint, id bigint, page string")
    out = next_within(views, "user", "at", "id", "page", 1_800_000)
    assert {tuple(r) for r in out.collect()} == {("x", "y", 1, 0.25), ("x", None, 3, 0.75), ("y", "x", 1, 0.5), ("y", None, 1, 0.5)}
    assert out._jdf.queryExecution().executedPlan().toString().count("Join") == 0
