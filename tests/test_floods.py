from hydrospark.plans import floods
from tests.compare import check_against_sql


def test_flood_events_match_sql(spark, sf01, duck01):
    n = check_against_sql(floods.flood_events(spark, sf01), duck01, floods.FLOOD_EVENTS_SQL,
                          ["site_id", "level", "event_no"])
    assert n > 0


def test_flood_events_odd_rows(spark, odd_dir, duck_odd):
    check_against_sql(floods.flood_events(spark, odd_dir), duck_odd, floods.FLOOD_EVENTS_SQL,
                      ["site_id", "level", "event_no"])


def test_flood_duration_summary_match_sql(spark, sf01, duck01):
    check_against_sql(floods.flood_duration_summary(spark, sf01), duck01,
                      floods.FLOOD_DURATION_SUMMARY_SQL, ["site_id", "level"])


def test_classify_stage_match_sql(spark, odd_dir, duck_odd):
    check_against_sql(floods.classify_stage(spark, odd_dir), duck_odd, floods.CLASSIFY_STAGE_SQL,
                      ["site_id", "datetime"])


def test_prediction_requests_match_sql(spark, sf01, duck01):
    check_against_sql(floods.prediction_requests(spark, sf01), duck01,
                      floods.PREDICTION_REQUESTS_SQL, ["site_id", "event_start"])
