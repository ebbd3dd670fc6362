from pathlib import Path


def test_both_clocks_agree_in_any_session_zone(spark, data_dir):
    from ridgeline.functions import logs as L
    from ridgeline.session import ship_package
    ship_package(spark)
    stamps = ["01/Jul/2023:10:00:00 +0530", "31/Feb/2023:10:00:00 +0200", "05/Aug/2023:24:00:00 -0100", "05/AUG/2023:01:00:00 +0000", "05/Aug/2023:01:02:03",
              "05/Aug/2023:01:00:00 +0260", "05/Aug/2023:01:00:00 -1400", "05/Aug/2023:01:00:00 +1401", "26/Mar/2023:02:30:00 +0100"]
    made = spark.createDataFrame([(f'h - - [{s}] "GET / HTTP/1" 200 [05/Aug/2023:01:00:00 +0100]',) for s in stamps] + [(None,), ("",)], "value string")
    lines = made.union(spark.read.parquet(f"{data_dir}/access_log.parquet").select("value"))
    v, zone = lines.value, spark.conf.get("spark.sql.session.timeZone")
    assert lines.select(L.log_time(v).alias("a"), L.arrow_log_time(v).alias("b")).where("NOT a <=> b").isEmpty()
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        found = made.select(L.zone_offset(v).alias("o"), L.utc_time(L.log_time(v), L.zone_offset(v)).cast("string").alias("t")).collect()
        assert [r.o for r in found] == [330, None, None, None, None, None, -840, None, 60, None, None]
        assert [r.t for r in found if r.t] == ["2023-07-01 04:30:00", "2023-08-05 15:00:00", "2023-03-26 01:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
