"""Plan shape: one scan per input, no Python in the fact, one parse per line."""

import datetime as dt

from shoplake.plans import customers, jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_line_is_parsed_once(spark, sample_dir):
    events = jobs.silver_events_of(spark, sample_dir)
    orders = jobs.silver_orders_of(spark, sample_dir)
    plan = _plan(customers.last_touch_attribution(orders, events))
    assert plan.count("from_json") == 1 and plan.count("from_csv") == 1


def test_propensity_scores_stored_features(spark, sample_dir):
    """Fitting and scoring read the features many times, the event lines once."""
    assert "from_json" not in _plan(jobs.conversion_propensity(spark, sample_dir))
