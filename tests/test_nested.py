from ridgeline.plans import nested as Q
from tests.oracle import assert_same


def test_flatten_round_trip(spark, data_dir):
    assert_same(Q.nested_order_flatten(spark, data_dir), Q.FLATTEN_SQL, data_dir)
