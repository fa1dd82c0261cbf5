"""A micro-batch that Spark runs again after a restart leaves the outputs as they were.

Each stream is fed in two slices; then the commit of the last micro-batch
is removed from the checkpoint, so the next start replays that batch with
the same offsets, as after a crash between writing and committing.
"""

import os
import tempfile

from pyspark.sql import functions as F

from keyflux.operators import readings as rd
from keyflux.streaming import jobs
from keyflux.tables import stream_table
from tests.compare import assert_same
from tests.conftest import data_dir

AVAILABLE_NOW = {"availableNow": True}


def run_with_replay(spark, table, order, start):
    base = tempfile.mkdtemp(prefix="keyflux-replay-")
    src, out, ck = f"{base}/src", f"{base}/out", f"{base}/ck"
    df = spark.read.parquet(f"{data_dir('odd')}/{table}.parquet")
    mid = df.agg(F.expr(f"percentile_approx({order}, 0.5)")).first()[0]
    for part in (df.filter(F.col(order) <= mid), df.filter(F.col(order) > mid)):
        part.write.mode("append").parquet(src)
        start(stream_table(spark, src, table), out, ck).awaitTermination()
    commits = sorted(int(n) for n in os.listdir(f"{ck}/commits") if n.isdigit())
    os.remove(f"{ck}/commits/{commits[-1]}")
    if os.path.exists(f"{ck}/commits/.{commits[-1]}.crc"):
        os.remove(f"{ck}/commits/.{commits[-1]}.crc")
    start(stream_table(spark, src, table), out, ck).awaitTermination()
    assert sorted(int(n) for n in os.listdir(f"{ck}/commits") if n.isdigit()) == commits
    return df, out


def test_report_batches_replace_their_files(spark):
    df, out = run_with_replay(spark, "reading_messages", "msg_id",
                              lambda s, o, c: jobs.json_report(s, o, c, "7", trigger=AVAILABLE_NOW))
    want = rd.json_report_items(df.select("msg_id", "value"), "7")
    assert_same(spark.read.parquet(out).select("branch", "msg_id", "item"), want.toPandas())


def test_ingest_lands_each_row_once(spark):
    df, out = run_with_replay(spark, "reading_messages", "msg_id",
                              lambda s, o, c: jobs.ingest_readings(s, o, c, trigger=AVAILABLE_NOW))
    landed = spark.read.parquet(f"{out}/clean").count() + spark.read.parquet(f"{out}/quarantine").count()
    assert landed == df.count()


def test_running_count_state_survives_replay(spark):
    df, out = run_with_replay(spark, "page_views", "view_id",
                              lambda s, o, c: jobs.running_view_count(s, o, c, trigger=AVAILABLE_NOW))
    got = spark.read.parquet(out)
    per_user = got.groupBy("user_name").agg(F.count(F.lit(1)).alias("c"), F.max("views").alias("m"))
    assert per_user.filter("c != m").count() == 0
    assert got.count() == df.filter("user_name is not null").count()


def test_replayed_batch_is_published_once(spark):
    topics = tempfile.mkdtemp(prefix="keyflux-replay-topic-")
    df, _ = run_with_replay(spark, "reading_messages", "msg_id", lambda s, o, c: jobs.relay_readings(
        s, "t", c, f"{o}/rejected", folder=topics, trigger=AVAILABLE_NOW))
    assert spark.read.parquet(f"{topics}/t").count() == rd.valid_readings(df).count()
