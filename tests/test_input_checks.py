"""Strict reading of JSON, numbers and times, and streams that neither skip nor repeat."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

from pyspark.sql import functions as F

from tidemark.functions import finite_number, is_json_object, parse_event_time, stamp_seconds
from tidemark.plans.model import series_features
from tidemark.sources.streams import read_json_stream
from tidemark.streaming.epochs import EpochTable


def test_only_whole_objects_pass(spark):
    # Texts made up for the test.
    texts = {
        '{"Price":1}': True, ' {"a":{"b":1}} ': True, "{}": True, '{"a":"} {"}': True, '{"a":"\\"} {"}': True,
        '{"Price":1} {"Price":2}': False, "{'Price':1}": False, '{"a":1}{"a":2}': False, '{"a":1} x': False, "[1]": False,
        '{"a":1}}': False, '{"a":1}5}': False, '{"a":1} x {"a":2}': False, '{"a":1}, {"a":2}': False, '{"a":1}],[{"a":2}': False, '{"a":1': False,
        '{"a":[1,{"b":"]}"}]}': True, '{"a":1},"b":{}': False, "": False, None: False, '\t{"a":"é\\u00e9"}\n': True,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object("t").alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == texts


def test_final_newline_is_no_number_or_time(spark):
    row = spark.createDataFrame([("5\n", "2026-03-01 00:00:00\n")], "n string, t string").select(finite_number("n").alias("n"), parse_event_time("t").alias("t")).first()
    assert row.n is None and row.t is None


def test_stamps_are_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        at = F.timestamp_seconds(F.lit(int(dt.datetime(2026, 3, 8, 2, 30, tzinfo=dt.timezone.utc).timestamp())))
        assert spark.range(1).select(stamp_seconds(at)).first()[0] == "2026-03-08 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_old_files_are_read_after_a_first_run(spark, scratch):
    def run():
        stream = read_json_stream(spark, f"{scratch}/in", spark.createDataFrame([], "n long").schema)
        stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/check").trigger(availableNow=True).start(f"{scratch}/out").awaitTermination()

    os.makedirs(f"{scratch}/in")
    for n, age in ((1, 0), (2, 30 * 86400)):
        path = f"{scratch}/in/{n}.json"
        with open(path, "w") as file:
            json.dump({"n": n}, file)
        os.utime(path, (time.time() - age,) * 2)
        run()
    assert sorted(r.n for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 2]


def test_replayed_epoch_is_written_once(spark, scratch):
    rows = spark.createDataFrame([(1,)], "n long")
    for _ in range(2):
        EpochTable(spark, f"{scratch}/t", rows.schema).write(rows, 0)
    assert spark.read.parquet(f"{scratch}/t/*").count() == 1


def test_every_tick_but_the_first_is_a_model_row(spark):
    start = dt.datetime(2026, 3, 1)
    rows = [(a, start + dt.timedelta(minutes=7 * i), i, float(i * i), "Up") for a in "ab" for i in range(40)]
    series = spark.createDataFrame(rows, "asset string, event_time timestamp, seq long, price double, Behaviour string")
    got = series_features(series, "asset", ["event_time", "seq"]).where("asset = 'a'").orderBy("event_time").collect()
    assert len(got) == 39
    assert got[9].change_1 == (81 - 64) / 64 and got[9].change_3 == (49 - 36) / 36
