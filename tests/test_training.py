"""Stage forecasts with a network that was trained elsewhere."""

import numpy as np
import pytest

from hydrospark.plans.training import fill_short_gaps, forecast_stage


def load_small_network():
    """A made-up network: one hidden layer and fixed weights."""
    rng = np.random.default_rng(3)
    first, second = rng.normal(size=(24, 8)), rng.normal(size=(8, 4))
    return lambda past: np.maximum(past @ first, 0) @ second


def test_forecasts_equal_a_plain_loop(spark):
    hours = [h for h in range(80) if h not in (30, 60)]
    stage = {h: float(h % 7) + h / 10 for h in hours}
    rows = [("a", h, v) for h, v in stage.items()] + [("b", h, v + 1) for h, v in stage.items() if h < 20]
    got = forecast_stage(spark.createDataFrame(rows, "site_id string, hour bigint, stage double"), load_small_network, batch_size=7).collect()
    network, want = load_small_network(), {}
    for h in range(80):
        past = [stage.get(k) for k in range(h - 23, h + 1)]
        if None not in past:
            out = network(np.array([past]))[0]
            want |= {(h, k): (out[k - 1], stage.get(h + k)) for k in range(1, 5)}
    found = {(round(r.issue_time.timestamp() / 3600), r.lead_hours): (r.forecast_ft, r.observed_ft) for r in got}
    assert {r.site_id for r in got} == {"a"} and found.keys() == want.keys()
    assert all((r.valid_time - r.issue_time).total_seconds() == 3600 * r.lead_hours for r in got)
    for key, (forecast, seen) in want.items():
        assert found[key][0] == pytest.approx(forecast) and found[key][1] == seen


def test_only_the_first_hours_of_a_gap_are_filled(spark):
    rows = [("a", 0, 0.0), ("a", 2, 4.0), ("a", 8, 10.0)]
    got = fill_short_gaps(spark.createDataFrame(rows, "site_id string, hour bigint, stage double"), ["site_id"]).collect()
    assert sorted((r.hour, r.stage) for r in got) == [(0, 0.0), (1, 2.0), (2, 4.0), (3, 5.0), (4, 6.0), (8, 10.0)]
