from ridgeline.plans import club as Q
from tests.oracle import assert_same


def test_load_club_tables(spark, data_dir):
    first = Q.load_club_tables(spark, data_dir)
    assert_same(first, Q.LOAD_CLUB_TABLES_SQL, data_dir)
    again = Q.load_club_tables(spark, data_dir)
    assert sorted(first.collect()) == sorted(again.collect())
    assert spark.sql("SELECT COUNT(*) FROM club.facilities").first()[0] > 0


def test_catalog_listing_leaves_out_session_views(spark, data_dir):
    spark.range(1).createOrReplaceTempView("passing_view")
    Q.load_club_tables(spark, data_dir)
    lines = Q.describe_catalog(spark, "club")
    assert "table club.facilities" in lines and not any("passing_view" in line for line in lines)


def test_facility_reports(spark, data_dir):
    assert_same(Q.club_fee_facilities(spark, data_dir), Q.FEE_FACILITIES_SQL, data_dir)
    assert_same(Q.club_low_fee_facilities(spark, data_dir), Q.LOW_FEE_FACILITIES_SQL, data_dir)
    assert_same(Q.club_facilities_by_id(spark, data_dir), Q.FACILITIES_BY_ID_SQL, data_dir)
    assert_same(Q.club_facility_cost_labels(spark, data_dir), Q.FACILITY_COST_LABELS_SQL, data_dir)


def test_member_and_booking_reports(spark, data_dir):
    assert_same(Q.club_latest_members(spark, data_dir), Q.LATEST_MEMBERS_SQL, data_dir)
    assert_same(Q.club_tennis_players(spark, data_dir), Q.TENNIS_PLAYERS_SQL, data_dir)
    assert_same(Q.club_costly_bookings(spark, data_dir), Q.COSTLY_BOOKINGS_SQL, data_dir)
    assert_same(Q.club_facility_revenue(spark, data_dir), Q.FACILITY_REVENUE_SQL, data_dir)
    assert_same(Q.club_monthly_usage(spark, data_dir), Q.MONTHLY_USAGE_SQL, data_dir)


def test_costly_bookings_nonempty(spark, data_dir):
    assert Q.club_costly_bookings(spark, data_dir).count() > 0
