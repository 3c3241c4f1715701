"""Odd inputs, repeated requests and plan shapes."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.operators import drift, explain, histograms, metrics
from creditlens.operators import model as gbm
from creditlens.plans import drift as drift_jobs
from creditlens.plans import model as model_jobs
from creditlens.plans import requests as request_jobs
from creditlens.sources.requests import REQUEST_FIELDS, parse_applications
from creditlens.streaming import jobs as stream_jobs
from tests.test_model_and_stream import bundle_dir


@pytest.mark.parametrize("body,error", [
    ('{"amt_credit": 5} trailing', "malformed"), ('{"amt_credit": 5}{"a": 1}', "malformed"),
    ('{"amt_credit": 5},{"a": 1}', "malformed"), ("{'amt_credit': 5}", "malformed"), ("[1]", "malformed"),
    ('{"amt_credit": "1d"}', "bad_type"), ('{"amt_credit": "0x1p3"}', "bad_type"),
    ('{"amt_credit": " 5.5e1 "}', None), (' {"amt_credit": 5, "x": null, "y": NaN} ', None)])
def test_strict_bodies(spark, body, error):
    # made-up request bodies
    rows = spark.createDataFrame([(1, None, body)], "request_id long, sent_at timestamp, body string")
    row = parse_applications(rows).first()
    assert row.parse_error == error
    if body.startswith(" "):
        assert row.extras == {"x": "null", "y": "NaN"}


def test_drift_with_an_empty_side(spark, tmp_path):
    reference = spark.createDataFrame([(float(i % 9), float(i)) for i in range(1500)], "amt_credit double, age_years double")
    current = reference.limit(200).withColumn("age_years", F.lit(None).cast("double"))
    pairs = drift.shared_features(reference, current)
    stats = drift.drift_statistics(drift.value_counts(reference, current, pairs), drift.feature_names(pairs))
    found = {r.feature: r for r in drift.column_drift(stats).collect()}
    assert found["age_years"].score is None and found["amt_credit"].test == "wasserstein"
    for test in (drift.wasserstein_drift, drift.jensen_shannon_drift, drift.ks_drift, drift.chi_square_drift, drift.proportion_drift):
        assert {r.feature: r.drifted for r in test(stats).collect()}["age_years"] is None
    few = drift_jobs.check_drift(reference, current.limit(0), str(tmp_path / "report")).first()
    assert (few.status, few.n, few.should_retrain) == ("insufficient_data", 0, None)


def test_metrics_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "SK_ID_CURR long, score double, label long")
    assert [tuple(r) for r in metrics.roc_auc(empty).collect()] == [(None,)]
    assert metrics.gini(empty).count() == metrics.average_precision(empty).count() == metrics.capture_rate(empty).count() == 1


def test_no_join_gathers_all_rows(spark):
    rows = spark.range(3000).select(F.col("id").alias("SK_ID_CURR"), (F.col("id") % 50 / 50).alias("score"),
                                    (F.col("id") % 7 == 0).cast("long").alias("label"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for curve in (metrics.pr_curve(rows), metrics.cap_curve(rows)):
            plan = curve._jdf.queryExecution().sparkPlan().toString()
            assert "CartesianProduct" not in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_training_is_repeatable_and_beats_chance(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(gbm, "ROWS_PER_TRAINING_PARTITION", 300)
    rows = spark.createDataFrame(
        [(i, (i * 37 % 101) / 101, (i * 53 % 97) / 97, int((i * 37 % 101) / 101 + (i % 5) / 20 > 0.8)) for i in range(1500)],
        "SK_ID_CURR long, a double, b double, TARGET long")
    train, unseen = rows.where("SK_ID_CURR % 4 > 0"), rows.where("SK_ID_CURR % 4 = 0")
    params = gbm.GBTParams(max_iter=5, max_depth=3)
    tables = []
    for n, data in enumerate((train.repartition(2), train.repartition(5, "b"))):
        model = gbm.train_gbt(data, ["a", "b"], "TARGET", {"a": -1.0, "b": -1.0}, 2.0, params)
        model.save(str(tmp_path / f"m{n}"))
        tables.append(sorted(map(str, gbm.tree_table(spark, str(tmp_path / f"m{n}")).collect())))
    assert tables[0] == tables[1]
    scored = gbm.predict_probability(model, unseen, ["a", "b"], {"a": -1.0, "b": -1.0}, ["TARGET"])
    assert metrics.roc_auc(scored, "probability", "TARGET").first().auc > 0.8
    shares = explain.split_counts(gbm.tree_table(spark, str(tmp_path / "m0")), ["a", "b"], 10).collect()
    assert "a" in tuple(shares[0])


def test_training_partitions_stop_growing_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(gbm, "ROWS_PER_TRAINING_PARTITION", 10)
    rows = spark.range(1000).select(F.col("id").cast("double").alias("a"), (F.col("id") % 2).alias("TARGET"))
    assert gbm._training_frame(rows, ["a"], "TARGET", {"a": -1.0}, 1.0).rdd.getNumPartitions() <= 12


def test_a_small_training_set_needs_no_job_per_tree(spark):
    rows = spark.range(2000).select((F.col("id") * 37 % 101).alias("a"), (F.col("id") * 37 % 101 > 60).cast("int").alias("TARGET"))
    spark.sparkContext.setJobGroup("many-trees", "fit")
    try:
        model = gbm.train_gbt(rows, ["a"], "TARGET", {"a": -1.0}, 1.0, gbm.GBTParams(max_iter=40))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert model.getNumTrees == 40
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("many-trees")) < 40


def test_blocks_grow_the_trees_of_a_single_one(spark, monkeypatch):
    rows = spark.range(3000).select((F.col("id") * 37 % 101).alias("a"), (F.col("id") * 53 % 97).alias("b"),
                                    (F.col("id") * 37 % 101 + F.col("id") % 7 * 9 > 80).cast("int").alias("TARGET"))
    found = []
    for rows_per_block in (10_000, 500):
        monkeypatch.setattr(gbm, "ROWS_PER_TRAINING_PARTITION", rows_per_block)
        model = gbm.train_gbt(rows, ["a", "b"], "TARGET", {}.fromkeys("ab", -1.0), 2.0, gbm.GBTParams(max_iter=4, max_depth=4))
        found.append(gbm.predict_probability(model, rows, ["a", "b"], {}.fromkeys("ab", -1.0), ["a", "b"]).distinct().toPandas()
                     .groupby(["a", "b"]).probability.mean())
    assert (found[0] - found[1]).abs().max() < 1e-9


def test_stream_takes_the_same_copy_as_batch(spark, odd_dir, bundle_dir, tmp_path):
    bundle = model_jobs.load_bundle(spark, bundle_dir)
    out = str(tmp_path / "out")
    stream_jobs.run_scoring_stream(spark, os.path.join(odd_dir, "score_requests.parquet"), bundle, out)
    accepted = request_jobs.accepted_requests(spark, odd_dir)
    batch = model_jobs.score_requests(bundle, accepted).select(*model_jobs.SCORED_COLUMNS)
    key = lambda rows: sorted(map(repr, rows))
    assert key(spark.read.parquet(f"{out}/scored").drop("batch_id").collect()) == key(batch.collect())
    columns = ["request_id", "sent_at", *REQUEST_FIELDS]
    assert key(spark.read.parquet(f"{out}/log").select(columns).collect()) == key(accepted.select(columns).collect())


def test_trees_do_not_depend_on_how_many_rows_are_added_up_at_a_time(monkeypatch):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 9, (4, 2_000)).astype(np.uint8)
    positive = rng.random(2_000) < bins[0] / 12
    settings = vars(gbm.GBTParams(max_iter=4, max_depth=3))

    def grown() -> list[tuple]:
        trees = histograms.boost_block((0, 0), ([9] * 4, 2.0, settings), (0, bins, positive))
        return [(t.feature, t.cut, t.left, t.value.tolist()) for t in trees]

    at_once = grown()
    monkeypatch.setattr(histograms, "ROWS_AT_ONCE", 7)
    assert grown() == at_once
    assert len(at_once[-1][0]) > 3


def test_jobs_share_a_loaded_bundle(spark, small_dir, monkeypatch):
    fit, load, loaded = gbm.train_gbt, model_jobs.load_bundle, []
    monkeypatch.setattr(gbm, "train_gbt", lambda *args: fit(*args[:5], gbm.GBTParams(max_iter=2, max_depth=2)))
    monkeypatch.setattr(model_jobs, "load_bundle", lambda spark, path: loaded.append(path) or load(spark, path))
    monkeypatch.setattr(model_jobs, "_BUNDLES", {})
    first = model_jobs.ensure_bundle(spark, small_dir)
    assert model_jobs.ensure_bundle(spark, small_dir) is first
    assert loaded == [first.path] and first.threshold is not None
