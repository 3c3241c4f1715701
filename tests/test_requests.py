import datetime as dt
import json

import pytest

from creditlens.operators import requests as req
from creditlens.operators.features import MODEL_FEATURES
from creditlens.sources.requests import parse_applications

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)
BASE = {"amt_credit": 1000.0, "amt_annuity": 50.0, "amt_income_total": 400.0, "age_years": 30.0}


def _raw(spark, rows):
    return spark.createDataFrame(rows, "request_id long, sent_at timestamp, body string")


def _body(**over):
    d = dict(BASE)
    d.update(over)
    return json.dumps(d)


def test_parse_rules(spark):
    # Made-up request bodies that exercise each parsing rule.
    rows = [
        (1, T0, "  " + _body(amt_goods_price="200", is_male=1, channel="web", note={"a": 1}) + "\n"),
        (2, T0, None),
        (3, T0, '{"amt_credit": 10, "amt_annuity": '),
        (4, T0, _body(is_male=1.5)),
        (5, T0, _body(amt_credit="lots")),
        (6, T0, '{"AMT_CREDIT": 5.0, "amt_credit": 7.0, "Age_Years": 40, "amt_annuity": 1, "amt_income_total": 2}'),
        (7, T0, '{"amt_credit": NaN, "ext_source_1": null, "years_employed": 3, "amt_annuity": 1, '
                '"amt_income_total": 2, "age_years": 50, "REGION_RATING_CLIENT": "2"}'),
        (8, T0, "[1, 2, 3]"),
        (9, T0, _body(is_male=2.0, bureau_total_debt=True)),
    ]
    out = {r.request_id: r for r in parse_applications(_raw(spark, rows)).collect()}
    r1 = out[1]
    assert r1.parse_error is None and r1.amt_goods_price == 200.0 and r1.is_male == 1
    assert r1.years_employed == 0.0 and r1.ext_source_1 is None and r1.prev_app_count == 0
    assert r1.extras == {"channel": "web", "note": '{"a":1}'}
    assert out[2].parse_error == "empty" and out[2].amt_credit is None and out[2].extras is None
    assert out[3].parse_error == "malformed"
    assert out[4].parse_error == "bad_type"
    assert out[5].parse_error == "bad_type"
    assert out[6].amt_credit == 7.0 and out[6].age_years == 40.0
    r7 = out[7]
    assert r7.parse_error is None and r7.amt_credit is None and r7.ext_source_1 is None
    assert r7.years_employed == 3.0 and r7.extras == {"REGION_RATING_CLIENT": "2"}
    assert out[8].parse_error == "malformed"
    assert out[9].parse_error == "bad_type"


def test_numbers_in_extras_stay_as_sent(spark):
    # Made-up bodies: numbers in several spellings, inside nested values, and next to quotes and backslashes.
    extras = {
        '1.10': '1.10', '1e5': '1e5', '-0.50': '-0.50', '12345678901234567890.123': '12345678901234567890.123',
        '"1.10"': '1.10', '[1.0, "2.50", {"k3": 1E-2}]': '[1.0,"2.50",{"k3":1E-2}]', 'true': 'true', 'null': 'null',
        r'"say \"5.0\" or C:\\"': 'say "5.0" or C:\\', '"%s"' % (r'\"1.0 ' * 9000): '"1.0 ' * 9000, '"3.0: 4.0, 5.0"': '3.0: 4.0, 5.0',
    }
    rows = [(i, T0, _body()[:-1] + f', "extra 7.0": {sent}}}') for i, sent in enumerate(extras)]
    out = {r.request_id: r for r in parse_applications(_raw(spark, rows)).collect()}
    assert [out[i].extras for i in range(len(extras))] == [{"extra 7.0": kept} for kept in extras.values()]
    assert all(r.amt_credit == 1000.0 and r.parse_error is None for r in out.values())


def test_only_decimal_extras_fill_features(spark):
    # Made-up extras: Java would read "1d" and "0x1p3" as numbers, JSON does not.
    sent = {'"1d"': 0.0, '"0x1p3"': 0.0, '"2.50"': 2.5, '3e0': 3.0, '"NaN"': 0.0, 'NaN': 0.0, 'true': 0.0, '" 4 "': 4.0}
    rows = [(i, T0, _body()[:-1] + f', "REGION_RATING_CLIENT": {v}}}') for i, v in enumerate(sent)]
    aligned = req.align_features(req.accepted(req.checked_requests(_raw(spark, rows))))
    place = [f.lower() for f in MODEL_FEATURES].index("region_rating_client")
    assert {r.request_id: r.features[place] for r in aligned.collect()} == dict(enumerate(sent.values()))


def test_validation_and_dedupe(spark):
    # Made-up requests: repeats, boundary ages, a missing amount.
    rows = [
        (1, T0 + dt.timedelta(hours=1), _body(age_years=18)),
        (1, T0, _body(age_years=25)),
        (2, T0, _body(age_years=100, amt_annuity=0)),
        (3, T0, '{"amt_annuity": 5, "amt_income_total": -1, "age_years": 99.9}'),
        (4, T0, None),
        (4, T0, None),
        (5, T0, _body(age_years=18.01)),
    ]
    checked = {r.request_id: r for r in req.checked_requests(_raw(spark, rows)).collect()}
    assert len(checked) == 5
    assert checked[1].valid and checked[1].age_years == 25.0
    assert checked[2].errors == ["amt_annuity", "age_years"]
    assert checked[3].errors == ["amt_credit", "amt_income_total"]
    assert checked[4].errors == ["body"] and not checked[4].valid
    assert checked[5].valid and checked[5].errors == []


def test_serving_and_alignment(spark):
    # Made-up accepted requests.
    rows = [
        (1, T0, _body(amt_income_total=0.5, amt_goods_price=0, ext_source_2=0.6, years_employed=-1,
                      REGION_RATING_CLIENT="3", prev_refused=2)),
        (2, T0, _body(ext_source_1=0.3, ext_source_2=0.6, ext_source_3=0.9, years_employed=4)),
    ]
    acc = req.accepted(req.checked_requests(_raw(spark, rows)))
    sf = {r.request_id: r for r in req.serving_features(acc).collect()}
    assert sf[1].credit_income_ratio == 1000.0 and sf[1].credit_goods_ratio == 1000.0
    assert sf[1].ext_source_mean == pytest.approx(0.2) and sf[1].ext_source_nulls == 2
    assert sf[1].is_unemployed == 1 and sf[2].is_unemployed == 0
    assert sf[2].ext_source_mean == pytest.approx(0.6) and sf[2].annuity_income_ratio == 50.0 / 400.0
    vec = {r.request_id: dict(zip(MODEL_FEATURES, r.features)) for r in req.align_features(acc).collect()}
    v1 = vec[1]
    assert len(v1) == 36 and v1["AMT_CREDIT"] == 1000.0 and v1["EXT_SOURCE_1"] == 0.0
    assert v1["REGION_RATING_CLIENT"] == 3.0 and v1["prev_refused"] == 2.0 and v1["install_count"] == 0.0
    assert v1["credit_income_ratio"] == 1000.0 and v1["age_years"] == 30.0
    assert vec[2]["EXT_SOURCE_3"] == 0.9 and vec[2]["years_employed"] == 4.0


def test_odd_rows_give_one_verdict_per_request(spark, odd_dir):
    from creditlens.plans import requests as request_jobs
    raw = request_jobs.raw_requests(spark, odd_dir)
    verdicts = request_jobs.validate_applications(spark, odd_dir)
    assert verdicts.count() == raw.select("request_id").distinct().count()
    accepted = request_jobs.accepted_requests(spark, odd_dir)
    assert accepted.count() == verdicts.where("valid").count()
    assert accepted.where("amt_credit <= 0 OR age_years <= 18 OR age_years >= 100").count() == 0
    vectors = request_jobs.align_features(spark, odd_dir).collect()
    assert all(len(r.features) == 36 and all(v == v for v in r.features) for r in vectors)
