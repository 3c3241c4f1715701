import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from creditlens.operators.model import GBTParams
from creditlens.plans import model as model_jobs
from creditlens.plans import requests as request_jobs
from creditlens.streaming import jobs as stream_jobs

SMALL = GBTParams(max_iter=4, max_depth=3)


@pytest.fixture(scope="module")
def bundle_dir(spark, small_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("bundle"))
    row = model_jobs.build_bundle(spark, small_dir, out, SMALL, cross_validate=True)
    assert row["n_train"] + row["n_holdout"] == spark.read.parquet(
        f"{small_dir}/application_train.parquet").count()
    return out


def test_bundle_reloads_and_scores_identically(spark, small_dir, bundle_dir):
    b1 = model_jobs.load_bundle(spark, bundle_dir)
    b2 = model_jobs.load_bundle(spark, bundle_dir)
    flat = spark.read.parquet(f"{small_dir}/application_train.parquet")
    from creditlens.plans import features
    flat = features.flat_feature_table(spark, small_dir)
    p1 = {r.SK_ID_CURR: r.probability for r in model_jobs.calibrated_probability(b1, flat, ["SK_ID_CURR"]).collect()}
    p2 = {r.SK_ID_CURR: r.probability for r in
          model_jobs.calibrated_probability(b2, flat.repartition(3), ["SK_ID_CURR"]).collect()}
    assert p1 == p2 and len(p1) == flat.count()
    assert all(0.0 <= p <= 1.0 for p in p1.values())
    cv = spark.read.parquet(f"{bundle_dir}/cv").collect()
    folds = [r for r in cv if r.fold is not None]
    mean = [r for r in cv if r.fold is None][0]
    assert len(folds) == 5
    assert mean.auc == pytest.approx(sum(r.auc for r in folds) / 5)
    metrics = spark.read.parquet(f"{bundle_dir}/metrics").first()
    assert 0 <= metrics.holdout_auc <= 1 and -1 <= metrics.gini <= 1


def test_attributions_add_up_to_margin(spark, small_dir, bundle_dir):
    b = model_jobs.load_bundle(spark, bundle_dir)
    from creditlens.operators import explain
    from creditlens.operators import model as gbm
    from creditlens.plans import features
    flat = features.flat_feature_table(spark, small_dir).limit(40)
    wide = explain.shap_values_wide(flat, "SK_ID_CURR", b.features, b.trees, b.sentinels)
    sums = {r.SK_ID_CURR: sum(r.shap) for r in wide.collect()}
    raw = gbm.predict_probability(b.model, flat, b.features, b.sentinels, ["SK_ID_CURR"]).collect()
    import math
    for r in raw:
        p = min(max(r.probability, 1e-12), 1 - 1e-12)
        assert sums[r.SK_ID_CURR] + b.expected_margin() == pytest.approx(math.log(p / (1 - p)), abs=1e-6)


def test_ensemble_reloads_scores_and_explains(spark, small_dir, tmp_path):
    import math

    from creditlens.operators import explain
    from creditlens.operators import model as gbm
    from creditlens.plans import features

    first = {r.SK_ID_CURR: r.probability for r in model_jobs.calibrated_ensemble(spark, small_dir, SMALL).collect()}
    bundle = model_jobs.ensure_ensemble(spark, small_dir, SMALL)
    flat = features.flat_feature_table(spark, small_dir).where(F.col("SK_ID_CURR").isin(list(first)))
    again = {r.SK_ID_CURR: r.probability for r in model_jobs.calibrated_probability(bundle, flat, ["SK_ID_CURR"]).collect()}
    assert first == again and len(bundle.members) == 5 and all(0 <= p <= 1 for p in first.values())
    assert spark.read.parquet(f"{bundle.path}/metrics").first()["sample"] == "in-sample"

    some = flat.limit(20).cache()
    sums = {r.SK_ID_CURR: sum(r.shap) for r in explain.shap_values_wide(
        some, "SK_ID_CURR", bundle.features, bundle.attribution, bundle.sentinels).collect()}
    margins = dict.fromkeys(sums, 0.0)
    for model, _ in bundle.members:
        for r in gbm.predict_probability(model, some, bundle.features, bundle.sentinels, ["SK_ID_CURR"]).collect():
            margins[r.SK_ID_CURR] += math.log(r.probability / (1 - r.probability)) / 5
    assert all(sums[i] + bundle.expected_margin() == pytest.approx(margins[i], abs=1e-6) for i in sums)

    out = str(tmp_path / "scored")
    scored = model_jobs.ensemble_scoring(spark, small_dir, out, SMALL)
    assert scored.columns == [*model_jobs.SCORED_COLUMNS, "threshold"]
    assert scored.count() == request_jobs.accepted_requests(spark, small_dir).count()
    assert {r.threshold for r in scored.collect()} == {bundle.threshold}
    assert spark.read.parquet(f"{out}/quarantine").count() > 0


def test_reliability_covers_the_holdout(spark, small_dir, bundle_dir):
    rows = model_jobs.reliability_of(spark, small_dir, model_jobs.load_bundle(spark, bundle_dir)).collect()
    for sample in ("calibration", "evaluation"):
        own = sorted((r for r in rows if r["sample"] == sample), key=lambda r: r.decile)
        assert [r.decile for r in own] == list(range(1, 11))
        assert max(r.n_rows for r in own) - min(r.n_rows for r in own) <= 1
        assert all(a.mean_probability <= b.mean_probability for a, b in zip(own, own[1:]))
        if sample == "calibration":
            assert sum(r.mean_probability * r.n_rows for r in own) == pytest.approx(sum(r.n_defaults for r in own))


def _split_requests(spark, small_dir, folder, parts=3):
    df = spark.read.parquet(f"{small_dir}/score_requests.parquet").orderBy("request_id")
    rows = df.collect()
    size = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part{i}")
        src = glob.glob(f"{folder}/part{i}/*.parquet")[0]
        shutil.copy(src, f"{folder}/requests_{i}.parquet")
    return rows


def test_stream_equals_batch_and_survives_restart(spark, small_dir, bundle_dir, tmp_path):
    b = model_jobs.load_bundle(spark, bundle_dir)
    staging = tmp_path / "staging"
    feed = tmp_path / "feed"
    os.makedirs(feed)
    _split_requests(spark, small_dir, str(staging))
    out = str(tmp_path / "out")
    # First run sees one file, the restart sees the rest plus a replayed copy of the first.
    shutil.copy(staging / "requests_0.parquet", feed / "requests_0.parquet")
    stream_jobs.run_scoring_stream(spark, str(feed), b, out, max_files_per_trigger=1)
    for i in (1, 2):
        shutil.copy(staging / f"requests_{i}.parquet", feed / f"requests_{i}.parquet")
    shutil.copy(staging / "requests_0.parquet", feed / "requests_0_again.parquet")
    stream_jobs.run_scoring_stream(spark, str(feed), b, out, max_files_per_trigger=1)
    streamed = spark.read.parquet(f"{out}/scored").drop("batch_id")
    checked = request_jobs.checked_requests(spark, small_dir)
    batch = model_jobs.score_requests(b, request_jobs.accepted_requests(spark, small_dir)) \
        .select(*model_jobs.SCORED_COLUMNS)
    s_rows = sorted(tuple(r) for r in streamed.collect())
    b_rows = sorted(tuple(r) for r in batch.collect())
    assert len(s_rows) == len({r[0] for r in s_rows})
    assert [r[:5] for r in s_rows] == [r[:5] for r in b_rows]
    log = spark.read.parquet(f"{out}/log").drop("batch_id")
    assert log.count() == streamed.count() == checked.where("valid").count()
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.count() == checked.where("NOT valid").count()


def test_drift_alerts_and_served_counter(spark, small_dir, bundle_dir, tmp_path):
    from creditlens.operators import drift
    b = model_jobs.load_bundle(spark, bundle_dir)
    staging = tmp_path / "staging"
    feed = tmp_path / "feed"
    os.makedirs(feed)
    _split_requests(spark, small_dir, str(staging))
    for i in range(3):
        shutil.copy(staging / f"requests_{i}.parquet", feed / f"requests_{i}.parquet")
    out = str(tmp_path / "out")
    stream_jobs.run_scoring_stream(spark, str(feed), b, out, with_drift_alerts=True,
                                   baseline_path=f"{bundle_dir}/baseline", max_files_per_trigger=1,
                                   alert_every=100)
    alerts = {r.at_count: r for r in spark.read.parquet(f"{out}/alerts").collect()}
    accepted = request_jobs.accepted_requests(spark, small_dir)
    n = accepted.count()
    assert sorted(alerts) == list(range(100, n + 1, 100))
    baseline = spark.read.parquet(f"{bundle_dir}/baseline")
    first = accepted.orderBy("request_id").limit(200)
    pairs = drift.shared_features(baseline, first, list(stream_jobs.REQUEST_FIELDS))
    stats = drift.drift_statistics(drift.value_counts(baseline, first, pairs), drift.feature_names(pairs))
    verdict = drift.dataset_verdict(drift.column_drift(stats), 200).first()
    assert alerts[200].n_features_drifted == verdict.n_features_drifted
    assert alerts[200].drift_share == verdict.drift_share
    row = stream_jobs.served_so_far(spark, out).first()
    assert row.predictions_served == n and row.threshold == round(b.threshold, 4)


def test_log_over_several_micro_batches(spark, odd_dir, bundle_dir, tmp_path):
    """Each request counts as its first micro-batch shows it, whatever arrives later."""
    raw = spark.read.parquet(f"{odd_dir}/score_requests.parquet")
    rows = [tuple(r) for r in raw.orderBy("request_id", "sent_at", "body").collect()]
    late = rows[5]
    parts = [rows[0::3] + [(late[0], None, "{}")], rows[1::3] + rows[0:60:3], rows[2::3] + [(None, None, None)] * 3]
    feed, out = tmp_path / "feed", str(tmp_path / "out")
    os.makedirs(feed)
    for i, part in enumerate(parts):
        spark.createDataFrame(part, raw.schema).coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
    b = model_jobs.load_bundle(spark, bundle_dir)
    expected, seen = [], set()
    for i, part in enumerate(parts):  # one micro-batch each, with a restart in between
        shutil.copy(glob.glob(str(tmp_path / f"part{i}" / "*.parquet"))[0], feed / f"{i}.parquet")
        stream_jobs.run_scoring_stream(spark, str(feed), b, out)
        expected += [r for r in part if r[0] not in seen]
        seen |= {r[0] for r in part}
    once = request_jobs.req.checked_requests(spark.createDataFrame(expected, raw.schema))
    batch = model_jobs.score_requests(b, request_jobs.req.accepted(once), stream_jobs.LOG_COLUMNS[1:-1])
    log = spark.read.schema(batch.select(*stream_jobs.LOG_COLUMNS).schema).parquet(f"{out}/log").drop("batch_id")

    def row(r):
        return (r.request_id, *[sorted(v.items()) if isinstance(v, dict) else v for v in r[1:]])

    found = sorted(map(row, log.collect()), key=lambda r: r[0])
    assert found == sorted(map(row, batch.select(*stream_jobs.LOG_COLUMNS).collect()), key=lambda r: r[0])
    rejected = spark.read.parquet(f"{out}/quarantine")
    assert rejected.count() == once.where("not valid").count() and rejected.where("request_id is null").count() == 1
    assert stream_jobs.served_so_far(spark, out).first().predictions_served == len(found) > 100


def test_many_drift_verdicts_take_as_many_jobs_as_one(spark, bundle_dir, tmp_path):
    from creditlens.operators import drift
    n = 3000
    baseline = spark.read.parquet(f"{bundle_dir}/baseline")
    fields = ", ".join(f"{name} {kind}" for name, (kind, _) in stream_jobs.REQUEST_FIELDS.items())
    pairs = drift.shared_features(baseline, spark.createDataFrame([], fields), list(stream_jobs.REQUEST_FIELDS))
    reference = drift.reference_value_counts(baseline, pairs)
    log = spark.range(n).select(F.col("id").alias("request_id"), *[
        (F.col("id") * (i + 3) % 97).cast(kind).alias(name)
        for i, (name, (kind, _)) in enumerate(stream_jobs.REQUEST_FIELDS.items())])
    jobs, verdicts = {}, {}
    for every in (n, n // 50):
        out = str(tmp_path / f"every{every}")
        log.write.parquet(f"{out}/log/batch_id=0")
        spark.sparkContext.setJobGroup(f"alerts{every}", "drift verdicts")
        stream_jobs.drift_alerts(spark, out, 0, 0, n, reference, pairs, every)
        jobs[every] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"alerts{every}"))
        verdicts[every] = {r.at_count: r.n_features_drifted for r in spark.read.parquet(f"{out}/alerts").collect()}
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(verdicts[n]) == 1 and len(verdicts[n // 50]) == 50
    assert verdicts[n][n] == verdicts[n // 50][n]
    assert 0 < jobs[n // 50] <= jobs[n] + 3


def test_challenger_is_compared_on_unseen_applicants(spark, small_dir, tmp_path):
    from creditlens.plans import challenger
    out = str(tmp_path / "shadow")
    rows = {r.model: r for r in challenger.challenger_comparison(spark, small_dir, out, SMALL).collect()}
    champion, other = rows["champion"], rows["challenger"]
    trained = spark.read.parquet(f"{out}/champion/metrics").first()
    assert (champion.auc, champion.gini, champion.average_precision, champion.threshold) == pytest.approx(
        (trained.holdout_auc, trained.gini, trained.ap, trained.threshold))
    assert champion.n_features == 36 < other.n_features == 49 and champion.n_changed == 0
    applicants = spark.read.parquet(f"{out}/applicants").collect()
    assert len(applicants) == champion.n_evaluation == other.n_evaluation
    assert min(r.SK_ID_CURR for r in applicants) > sorted(
        r.SK_ID_CURR for r in spark.read.parquet(f"{small_dir}/application_train.parquet").collect())[-len(applicants) - 1]
    for name, row in rows.items():
        own = [(r[f"{name}_decision"], r.TARGET, r[f"{name}_decision"] != r.champion_decision) for r in applicants]
        assert row.n_defaults == sum(t for _, t, _ in own) and row.n_changed == sum(c for _, _, c in own)
        assert row.n_approved == sum(d == "APPROVE" for d, _, _ in own) and row.n_declined == sum(d == "DECLINE" for d, _, _ in own)
        assert row.approved_defaults == sum(t for d, t, _ in own if d == "APPROVE")
