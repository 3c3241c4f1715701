"""Retraining backtest and parameter search, with few small trees."""

import pytest
from pyspark.sql import functions as F

from creditlens.operators import drift, metrics
from creditlens.operators import model as gbm
from creditlens.operators.features import LABEL, MODEL_FEATURES
from creditlens.operators.model import GBTParams
from creditlens.plans import features, retraining
from creditlens.plans import model as model_jobs

SMALL = GBTParams(max_iter=3, max_depth=3)


@pytest.fixture(scope="module")
def flat(spark, small_dir):
    return features.flat_feature_table(spark, small_dir).checkpoint()


def test_backtest_equals_fits_by_hand(spark, flat):
    found = {r.period: r for r in retraining.replay(flat.repartition(5), SMALL).collect()}
    keys = sorted(r.SK_ID_CURR for r in flat.select("SK_ID_CURR").collect())
    sizes = [len(keys) // 5 + (p < len(keys) % 5) for p in range(5)]
    assert sorted(found) == [2, 3, 4, 5]
    assert [found[p].n_applicants for p in range(2, 6)] == sizes[1:]
    assert [found[p].n_train for p in range(2, 6)] == [sum(sizes[:p]) for p in range(1, 5)]
    assert found[2].retrained_auc == found[2].frozen_auc

    def rows(low: int, high: int):
        return flat.where(F.col("SK_ID_CURR").between(keys[sum(sizes[:low - 1])], keys[sum(sizes[:high]) - 1]))

    names = list(MODEL_FEATURES)
    for known, area in ((rows(1, 3), found[4].retrained_auc), (rows(1, 1), found[4].frozen_auc)):
        sentinels = gbm.missing_sentinels(known, names)
        model = gbm.train_gbt(known, names, LABEL, sentinels, model_jobs.class_weight(known), SMALL)
        scored = gbm.predict_probability(model, rows(4, 4), names, sentinels, [LABEL])
        assert metrics.roc_auc(scored, "probability", LABEL).first().auc == pytest.approx(area)
    assert found[4].n_defaults == rows(4, 4).where("TARGET = 1").count()

    counts = drift.value_counts(rows(1, 1), rows(4, 4), [(f, f) for f in names])
    alone = drift.column_drift(drift.drift_statistics(counts, names)).where("drifted").count()
    assert found[4].n_features_drifted == alone


@pytest.mark.parametrize("n_rows", [0, 3])
def test_backtest_of_hardly_any_applicants(flat, n_rows):
    few = flat.where("TARGET = 0").orderBy("SK_ID_CURR").limit(n_rows)
    found = retraining.replay(few, SMALL).orderBy("period").collect()
    assert [r.n_applicants for r in found] == [int(p <= n_rows) for p in range(2, 6)]
    assert all(r.retrained_auc is None and r.frozen_auc is None for r in found)
