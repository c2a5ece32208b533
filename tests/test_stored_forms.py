"""Tables in every stored form, resumed runs in any time zone, strict patterns."""

import os
import shutil
import subprocess
import sys

from pyspark.sql import functions as F

from riskloom.functions.keys import customer_key_well_formed, strict_date
from riskloom.operators.claims import share_where
from riskloom.sources.tables import stream_table
from riskloom.streaming.decode import event_time


def test_streams_read_files_and_folders_of_exactly_their_table(spark, sf001, tmp_path):
    source = os.path.join(sf001, "claim_events.parquet")
    want = spark.read.parquet(source).count()
    for form in ("file", "folder"):
        folder = tmp_path / form
        target = folder / "claim_events.parquet" / "part-0.parquet" if form == "folder" else folder / "claim_events.parquet"
        target.parent.mkdir(parents=True)
        shutil.copy(source, target)
        shutil.copy(source, folder / "claim_events_old.parquet")
        query = stream_table(spark, str(folder), "claim_events").writeStream.format("memory").queryName(f"as_{form}")
        query.option("checkpointLocation", str(tmp_path / f"log-{form}")).trigger(availableNow=True).start().awaitTermination()
        assert spark.table(f"as_{form}").count() == want


def test_a_trailing_line_break_is_no_match(spark):
    row = spark.range(1).select(
        customer_key_well_formed(F.lit("CUST00000001\n")), customer_key_well_formed(F.lit("CUST00000001")),
        strict_date(F.lit("2026-01-02\n")), event_time(F.lit("2026-01-02 03:04:05\n")), event_time(F.lit("2026-01-02T03:04:05Z\n")),
    ).first()
    assert tuple(row) == (False, True, None, None, None)


def test_shares_leave_out_marker_rows(spark):
    rows = spark.createDataFrame([("a", True, 1), ("a", False, None), ("a", False, None), ("b", False, None)], "k string, claim boolean, x int")
    assert sorted(map(tuple, rows.groupBy("k").agg(share_where(F.col("x") == 1, F.col("claim"))).collect())) == [("a", 1.0), ("b", 0.0)]


RECORD = """
import sys, time
from datetime import datetime
from pyspark.sql import SparkSession
from riskloom.operators.snapshots import SnapshotStore
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate()
SnapshotStore(spark, sys.argv[1]).write_version(spark.range(1), datetime(2026, 6, 15))
print("END", SnapshotStore(spark, sys.argv[1]).last_run()[0].isoformat())
"""


def test_recorded_ends_do_not_depend_on_the_time_zone(tmp_path):
    env = os.environ | {"TZ": "Asia/Tokyo", "PYTHONPATH": os.pathsep.join(sys.path)}
    run = subprocess.run([sys.executable, "-c", RECORD, str(tmp_path / "store")], env=env, capture_output=True, text=True, timeout=120)
    assert "END 2026-06-15T00:00:00" in run.stdout, run.stderr[-2000:]
