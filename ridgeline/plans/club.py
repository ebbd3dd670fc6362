"""Country-club bookings: catalog loading and the facility / member / booking reports.

Bookings may be delivered twice (same ``bookid``, identical row), so every
booking measure first removes repeats by key.  Per-facility measures are
pre-aggregated on the bookings side (a partial aggregate on ``facid`` and the
guest flag) before the join to ``facilities``; Spark broadcasts the facility
table only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.session import work_dir, written
from ridgeline.sources.tables import load

CLUB_TABLES = ("facilities", "members", "bookings")
GUEST_ID = 0


def store_catalog_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str,
                         location: str) -> DataFrame:
    """Drop and recreate ``database``; store each frame as a Parquet catalog table.

    Tables are written under ``location`` (a fresh folder) and registered by
    name, so plain SQL can query them.  Returns (table_name, row_count) read
    back from the catalog.
    """
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}/{database}.db'")
    for name, df in tables.items():
        (df.write.format("parquet").mode("overwrite")
         .option("path", f"{location}/{database}.db/{name}")
         .saveAsTable(f"{database}.{name}"))
    counts = None
    for name in tables:
        c = spark.sql(f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {database}.{name}")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def describe_catalog(spark: SparkSession, database: str) -> list[str]:
    """Databases, tables and schemas as text lines (what a user would print)."""
    lines = [f"database {d.name}" for d in spark.catalog.listDatabases()]
    for t in spark.catalog.listTables(database):
        if t.isTemporary:  # views of the session are listed with every database
            continue
        lines.append(f"table {database}.{t.name}")
        lines.append(spark.table(f"{database}.{t.name}").schema.simpleString())
    return lines


def load_club_tables(spark: SparkSession, data_dir: str, database: str = "club") -> DataFrame:
    tables = {n: load(spark, data_dir, n) for n in CLUB_TABLES}
    counts = store_catalog_tables(spark, tables, database, work_dir(spark, "club"))
    print("\n".join(describe_catalog(spark, database)))
    return counts


def club_fee_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    f = load(spark, data_dir, "facilities")
    return f.select("facid", "name", (F.col("membercost") > 0).alias("charges_members"))


def club_low_fee_facilities(spark: SparkSession, data_dir: str, ratio: float = 0.2) -> DataFrame:
    f = load(spark, data_dir, "facilities")
    share = F.try_divide(F.col("membercost"), F.col("monthlymaintenance"))
    return (f.filter((F.col("membercost") > 0) & (F.col("monthlymaintenance") != 0) & (share < ratio))
            .select("facid", "name", "membercost", "monthlymaintenance"))


def club_facilities_by_id(spark: SparkSession, data_dir: str, ids=(1, 5)) -> DataFrame:
    f = load(spark, data_dir, "facilities")
    return f.filter(F.col("facid").isin(list(ids)))


def club_facility_cost_labels(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    f = load(spark, data_dir, "facilities")
    label = F.when(F.col("monthlymaintenance") > limit, "Expensive").otherwise("Cheap")
    return f.select("facid", "name", "monthlymaintenance", label.alias("cost_label"))


def club_latest_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member whose joindate equals the overall latest one (a scalar subquery keeps ties)."""
    m = load(spark, data_dir, "members")
    latest = m.agg(F.max("joindate")).scalar()
    return m.filter(F.col("joindate") == latest).select("memid", "firstname", "surname", "joindate")


def unique_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings with re-delivered copies removed (rows equal in bookid are identical)."""
    return load(spark, data_dir, "bookings").dropDuplicates(["bookid"])


def _full_name() -> F.Column:
    return F.concat(F.col("firstname"), F.lit(" "), F.col("surname"))


def club_tennis_players(spark: SparkSession, data_dir: str, court_word: str = "Tennis Court") -> DataFrame:
    f = load(spark, data_dir, "facilities").filter(F.col("name").contains(court_word))
    pairs = (load(spark, data_dir, "bookings").filter(F.col("memid") != GUEST_ID)
             .select("memid", "facid").distinct())
    m = load(spark, data_dir, "members").select("memid", "firstname", "surname")
    return (pairs.join(f.select("facid", F.col("name").alias("court_name")), "facid")
            .join(m, "memid")
            .select("memid", _full_name().alias("member_name"), "facid", "court_name"))


def booking_cost(slots: F.Column, memid: F.Column, membercost: F.Column, guestcost: F.Column) -> F.Column:
    return slots * F.when(memid == GUEST_ID, guestcost).otherwise(membercost)


def club_costly_bookings(spark: SparkSession, data_dir: str, day: str = "2022-09-14",
                         min_cost: float = 30.0) -> DataFrame:
    d = _dt.date.fromisoformat(day)
    start = _dt.datetime(d.year, d.month, d.day)
    end = start + _dt.timedelta(days=1)
    b = (load(spark, data_dir, "bookings")
         .filter((F.col("starttime") >= F.lit(start).cast("timestamp_ntz"))
                 & (F.col("starttime") < F.lit(end).cast("timestamp_ntz")))
         .dropDuplicates(["bookid"]))
    f = load(spark, data_dir, "facilities")
    m = load(spark, data_dir, "members")
    cost = booking_cost(F.col("slots"), F.col("memid"), F.col("membercost"), F.col("guestcost"))
    return (b.join(f, "facid").join(m.select("memid", "firstname", "surname"), "memid")
            .select("bookid", F.col("name").alias("facility_name"), _full_name().alias("member_name"),
                    cost.alias("cost"))
            .filter(F.col("cost") > min_cost))


def facility_revenue(bookings: DataFrame, facilities: DataFrame, threshold: float) -> DataFrame:
    """Revenue per facility (zero when unbooked), guests and members at their own rates."""
    is_guest = F.col("memid") == GUEST_ID
    slots = F.coalesce(F.col("slots"), F.lit(0)).cast("bigint")
    per_fac = bookings.groupBy("facid").agg(
        F.sum(F.when(is_guest, slots).otherwise(0)).alias("guest_slots"),
        F.sum(F.when(~is_guest, slots).otherwise(0)).alias("member_slots"))
    money = "decimal(38,6)"
    revenue = (F.coalesce(F.col("guest_slots"), F.lit(0)).cast(money) * F.col("guestcost").cast(money)
               + F.coalesce(F.col("member_slots"), F.lit(0)).cast(money) * F.col("membercost").cast(money))
    return (facilities.join(per_fac, "facid", "left")
            .select("facid", "name", revenue.cast("double").alias("revenue"))
            .withColumn("under_threshold", F.col("revenue") < threshold))


def club_facility_revenue(spark: SparkSession, data_dir: str, threshold: float = 1000.0) -> DataFrame:
    return facility_revenue(unique_bookings(spark, data_dir), load(spark, data_dir, "facilities"), threshold)


def peak_occupancy(bookings: DataFrame) -> DataFrame:
    """Per facility and day the most bookings at one moment, when that was first so, and the hours with any booking.

    Bookings count once by ``bookid`` and are cut at midnight.  Starts and ends
    are added up by moment before each day's moments are put in order.
    """
    half_hours = bookings.dropDuplicates(["bookid"]).where("slots >= 1").select(
        "facid", "starttime", (F.col("starttime") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("slots") * 30)).alias("endtime"))
    last_day = F.to_date(F.col("endtime") - F.expr("INTERVAL '0.000001' SECOND"))
    days = half_hours.select("*", F.explode(F.sequence(F.to_date("starttime"), last_day)).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    begin, end = F.greatest("starttime", midnight), F.least("endtime", midnight + F.expr("INTERVAL 1 DAY"))
    steps = days.select("facid", "day", F.inline(F.array(F.struct(begin.alias("moment"), F.lit(1).alias("step")), F.struct(end.alias("moment"), F.lit(-1).alias("step")))))
    moments = Window.partitionBy("facid", "day").orderBy("moment")
    held = (steps.groupBy("facid", "day", "moment").agg(F.sum("step").alias("step"))
            .select("facid", "day", "moment", F.sum("step").over(moments).alias("bookings"), F.lead("moment").over(moments).alias("until")))
    hours = F.timestamp_diff("MICROSECOND", F.col("moment"), F.col("until")) / 3.6e9
    return held.groupBy("facid", "day").agg(
        F.max("bookings").alias("peak"), F.min(F.struct((-F.col("bookings")).alias("fewer"), "moment"))["moment"].alias("peak_start"),
        F.sum(F.when(F.col("bookings") > 0, hours)).alias("busy_hours"))


def club_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_occupancy(load(spark, data_dir, "bookings"))


def referral_chains(members: DataFrame) -> DataFrame:
    """Per member: the first of their chain, the referrals up to it, and all who joined directly and altogether.

    Each round doubles the distance that a member looks up the chain, and adds
    the people found at that distance, so a chain of n takes log2(n) rounds.
    Members above whom referrals run in a loop have neither a first nor a depth;
    those in the loop are credited with everyone who leads to it.
    """
    ids = members.select(F.col("memid").alias("recommendedby"), F.lit(True).alias("known"))
    links = written(members.select("memid", "recommendedby").join(ids, "recommendedby", "left").select(
        "memid", F.when(F.col("known"), F.col("recommendedby")).alias("referrer")), "referrals")
    state = written(links.select("memid", F.coalesce("referrer", "memid").alias("up"), F.when(F.col("referrer").isNull(), 0).otherwise(1).cast("long").alias("steps"),
                                 F.lit(1).cast("long").alias("below"), F.least("memid", "referrer").alias("lowest")), "chains")
    reach, people = 1, links.count()
    while reach < 2 * people and not state.where(F.col("steps") == reach).isEmpty():
        found = state.where(F.col("steps") == reach).groupBy(F.col("up").alias("memid")).agg(F.sum("below").alias("more"))
        upper = state.select(F.col("memid").alias("up"), F.col("up").alias("upper"), F.col("steps").alias("upper_steps"), F.col("lowest").alias("upper_lowest"))
        state = written(state.join(upper, "up").join(found, "memid", "left").select(
            "memid", F.col("upper").alias("up"), (F.col("steps") + F.col("upper_steps")).alias("steps"),
            (F.col("below") + F.coalesce("more", F.lit(0))).alias("below"), F.least("lowest", "upper_lowest").alias("lowest")), "chains")
        reach *= 2

    # Whoever still looks further up has a loop above; after that many steps they stand on it.
    endless = state.where(F.col("steps") == reach)
    loops = endless.select(F.col("up").alias("on")).distinct().join(state.select(F.col("memid").alias("on"), F.col("lowest").alias("loop")), "on")
    led = endless.join(loops, F.col("up") == F.col("on")).groupBy("loop").agg(F.count(F.lit(1)).alias("led"))
    loops = loops.join(led, "loop").select(F.col("on").alias("memid"), "led")
    direct = links.where("referrer != memid").groupBy(F.col("referrer").alias("memid")).agg(F.count(F.lit(1)).alias("direct"))
    ends = F.col("steps") < reach
    return state.join(direct, "memid", "left").join(loops, "memid", "left").select(
        "memid", F.when(ends, F.col("up")).alias("root_memid"), F.when(ends, F.col("steps")).cast("int").alias("depth"),
        F.coalesce("direct", F.lit(0)).alias("direct"), (F.coalesce("led", "below") - 1).alias("total"))


def club_referral_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return referral_chains(load(spark, data_dir, "members"))


def club_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    b = unique_bookings(spark, data_dir)
    is_guest = F.col("memid") == GUEST_ID
    slots = F.coalesce(F.col("slots"), F.lit(0)).cast("bigint")
    return (b.groupBy("facid", F.trunc(F.to_date("starttime"), "month").alias("month"))
            .agg(F.count("*").alias("bookings"),
                 F.sum(F.when(~is_guest, slots).otherwise(0)).alias("member_slots"),
                 F.sum(F.when(is_guest, slots).otherwise(0)).alias("guest_slots"))
            .select("facid", "month", "bookings", "member_slots", "guest_slots"))


# Reference SQL (DuckDB) for the club reports.
LOAD_CLUB_TABLES_SQL = """
SELECT 'facilities' AS table_name, COUNT(*) AS row_count FROM facilities
UNION ALL SELECT 'members', COUNT(*) FROM members
UNION ALL SELECT 'bookings', COUNT(*) FROM bookings
"""

FEE_FACILITIES_SQL = "SELECT facid, name, membercost > 0 AS charges_members FROM facilities"

LOW_FEE_FACILITIES_SQL = """
SELECT facid, name, membercost, monthlymaintenance FROM facilities
WHERE membercost > 0 AND monthlymaintenance <> 0 AND membercost / monthlymaintenance < 0.2
"""

FACILITIES_BY_ID_SQL = "SELECT * FROM facilities WHERE facid IN (1, 5)"

FACILITY_COST_LABELS_SQL = """
SELECT facid, name, monthlymaintenance,
       CASE WHEN monthlymaintenance > 100 THEN 'Expensive' ELSE 'Cheap' END AS cost_label
FROM facilities
"""

LATEST_MEMBERS_SQL = """
SELECT memid, firstname, surname, joindate FROM members
WHERE joindate = (SELECT MAX(joindate) FROM members)
"""

TENNIS_PLAYERS_SQL = """
SELECT DISTINCT b.memid, m.firstname || ' ' || m.surname AS member_name, b.facid, f.name AS court_name
FROM bookings b JOIN facilities f ON b.facid = f.facid JOIN members m ON b.memid = m.memid
WHERE f.name LIKE '%Tennis Court%' AND b.memid <> 0
"""

COSTLY_BOOKINGS_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings WHERE CAST(starttime AS DATE) = DATE '2022-09-14')
SELECT * FROM (
  SELECT b.bookid, f.name AS facility_name, m.firstname || ' ' || m.surname AS member_name,
         b.slots * CASE WHEN b.memid = 0 THEN f.guestcost ELSE f.membercost END AS cost
  FROM b JOIN facilities f ON b.facid = f.facid JOIN members m ON b.memid = m.memid
) WHERE cost > 30
"""

FACILITY_REVENUE_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings),
r AS (
  SELECT f.facid, f.name,
         CAST(COALESCE(SUM(COALESCE(b.slots, 0) *
              CASE WHEN b.memid = 0 THEN f.guestcost ELSE f.membercost END), 0) AS DOUBLE) AS revenue
  FROM facilities f LEFT JOIN b ON b.facid = f.facid GROUP BY f.facid, f.name
)
SELECT facid, name, revenue, revenue < 1000 AS under_threshold FROM r
"""

MONTHLY_USAGE_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT facid, CAST(date_trunc('month', starttime) AS DATE) AS month, COUNT(*) AS bookings,
       CAST(SUM(CASE WHEN memid <> 0 THEN COALESCE(slots, 0) ELSE 0 END) AS BIGINT) AS member_slots,
       CAST(SUM(CASE WHEN memid = 0 THEN COALESCE(slots, 0) ELSE 0 END) AS BIGINT) AS guest_slots
FROM b GROUP BY 1, 2
"""
