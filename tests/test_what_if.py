import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from creditlens.operators import splits
from creditlens.operators.model import GBTParams
from creditlens.plans import features, model, requests, weekly_report, what_if
from creditlens.sources.tables import read_table


@pytest.fixture(scope="module")
def bundle(spark, small_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("what-if"))
    model.build_bundle(spark, small_dir, out, GBTParams(max_iter=6, max_depth=3), cross_validate=False)
    return model.load_bundle(spark, out)


def test_offers_are_the_largest_approved_shares(spark, small_dir, bundle):
    accepted = requests.accepted_requests(spark, small_dir)
    offers = {r.request_id: r for r in what_if.offers_for(bundle, accepted).collect()}
    scored = {}
    for tenth in range(10, 0, -1):
        smaller = accepted.withColumns({f: F.col(f) * (tenth / 10) for f in ("amt_credit", "amt_annuity", "amt_goods_price")})
        for r in model.request_probability(bundle, smaller).collect():
            scored[r.request_id, tenth] = r.prob
    amounts = {r.request_id: r.amt_credit for r in accepted.collect()}
    decided = {r.request_id: r.decision for r in model.score_requests(bundle, accepted).collect()}
    assert offers.keys() == amounts.keys()
    for key, r in offers.items():
        best = next((t for t in range(10, 0, -1) if scored[key, t] < 0.7 * bundle.threshold), None)
        want = (None, None, None) if best is None else (best / 10, amounts[key] * (best / 10), scored[key, best])
        assert (r.offered_share, r.offered_amount, r.offered_probability) == want
        assert r.decision == decided[key] and (r.decision == "APPROVE") == (r.offered_share == 1.0)
        assert r.amt_requested == amounts[key]


def test_stress_changes_raw_values_first(spark, small_dir, bundle):
    tables = [read_table(spark, small_dir, t) for t in ("bureau", "previous_application", "installments_payments")]
    applicants = read_table(spark, small_dir, "application_train")
    got = {r.scenario: r for r in what_if.stress_test(bundle, applicants, *tables).collect()}
    assert set(got) == {"base", "unemployment", "interest", "both"}
    loses = "DAYS_EMPLOYED BETWEEN -729 AND 0"
    jobless = applicants.withColumn("DAYS_EMPLOYED", F.expr(f"IF({loses}, 365243, DAYS_EMPLOYED)"))
    dearer = F.col("AMT_ANNUITY") * 1.2
    cases = {"base": (applicants, "false"), "unemployment": (jobless, loses), "interest": (
        applicants.withColumn("AMT_ANNUITY", dearer), "AMT_ANNUITY <> 0"), "both": (
        jobless.withColumn("AMT_ANNUITY", dearer), f"{loses} OR AMT_ANNUITY <> 0")}
    for name, (changed, affected) in cases.items():
        flat = features.feat.flat_feature_table(changed, *tables)
        rows = model.calibrated_probability(bundle, flat, ["SK_ID_CURR", "AMT_CREDIT"]).collect()
        r = got[name]
        assert r.n_applicants == len(rows) and r.n_affected == applicants.where(affected).count()
        assert r.mean_probability == pytest.approx(sum(x.probability for x in rows) / len(rows))
        assert r.n_approved == sum(x.probability < 0.7 * bundle.threshold for x in rows)
        assert r.n_declined == sum(x.probability > 1.5 * bundle.threshold for x in rows)
        assert r.expected_loss == pytest.approx(sum(x.probability * (x.AMT_CREDIT or 0) for x in rows))


def test_weeks_count_every_request_once(spark, small_dir, bundle):
    checked = requests.checked_requests(spark, small_dir)
    sent = {r.request_id: r.day for r in checked.select("request_id", F.col("sent_at").cast("date").alias("day")).collect()}
    probability = {r.request_id: r.prob for r in model.request_probability(bundle, requests.accepted_requests(spark, small_dir)).collect()}
    weeks = defaultdict(list)
    for key, day in sent.items():
        weeks[day - dt.timedelta(day.weekday())].append(probability.get(key))

    def tiers(values):
        found = Counter("low" if p < 0.2 else "medium" if p < 0.4 else "high" if p < 0.6 else "very_high" for p in values)
        return [max(found[t] / len(values), 0.0001) for t in ("low", "medium", "high", "very_high")]

    flat = features.flat_feature_table(spark, small_dir)
    trained = model.calibrated_probability(bundle, splits.split_by_key(flat)[0], ["SK_ID_CURR"]).collect()
    usual = tiers([r.probability for r in trained])
    got = {r.week_start: r for r in weekly_report.report_for(spark, small_dir, bundle).collect()}
    assert got.keys() == weeks.keys() and len(got) > 1
    for week, values in weeks.items():
        r, known = got[week], [p for p in values if p is not None]
        assert (r.n_requests, r.n_rejected) == (len(values), len(values) - len(known))
        assert r.n_approved + r.n_reviewed + r.n_declined == len(known)
        assert r.mean_probability == pytest.approx(sum(known) / len(known)) if known else r.tier_shift is None
        if known:
            assert r.tier_shift == pytest.approx(sum((c - u) * math.log(c / u) for c, u in zip(tiers(known), usual)), abs=1e-12)


def test_weeks_start_on_monday_in_utc(spark):
    # 5 January 2026 was a Monday
    times = spark.sql("SELECT explode(array(timestamp'2026-01-04 23:59:59.9Z', timestamp'2026-01-05 00:00:00Z',"
                      " timestamp'1969-12-28 12:00:00Z')) AS at")
    assert [r[0] for r in times.select(weekly_report.monday("at")).collect()] == [
        dt.date(2025, 12, 29), dt.date(2026, 1, 5), dt.date(1969, 12, 22)]


def test_week_without_accepted_requests(spark, bundle):
    raw = spark.sql("SELECT 1L AS request_id, timestamp'2026-01-05 00:00:00Z' AS sent_at, 'no json' AS body")
    from creditlens.operators import requests as ops
    row = weekly_report.weekly_report(bundle, ops.checked_requests(raw), dict.fromkeys(weekly_report.TIERS, 0.25)).first()
    assert tuple(row) == (dt.date(2026, 1, 5), 1, 1, 0, 0, 0, None, None)
