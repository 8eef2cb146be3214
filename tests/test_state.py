from berth.plans import state_jobs as sj
from berth.plans.reference_sql import load_sql
from compare import assert_same_rows, duck


def test_replay_matches_reference_sql(spark, sf001):
    assert_same_rows(sj.current_state(spark, sf001), duck(sf001), load_sql("replay_user_state"))


def test_cart_view_matches_reference_sql(spark, sf001):
    assert_same_rows(sj.cart_view(spark, sf001), duck(sf001), load_sql("cart_view"))
