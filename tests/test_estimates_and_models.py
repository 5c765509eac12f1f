"""Approximate aggregates, sampling and models against exact answers or held-out data."""

import pytest
from pyspark.sql import functions as F

from clinicflow.plans import estimates, models
from clinicflow.sources.tables import HospitalData
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_patients_within_error(spark, root, folder):
    base = f"{root}/{folder}"
    exact = dict(duck(base).execute(
        "SELECT id_medico, count(DISTINCT id_persona) FROM cita GROUP BY 1").fetchall())
    got = {r.id_medico: r.pacientes_aprox
           for r in estimates.approx_distinct_patients_by_doctor(spark, base).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[k] - v) / v for k, v in exact.items()]
    assert all(got[k] == v for k, v in exact.items() if v < 100)
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_payment_quantiles_rank_error(spark, root):
    base = f"{root}/odd"
    con = duck(base)
    got = estimates.approx_payment_quantiles_by_method(spark, base).collect()
    assert got
    for r in got:
        vals = sorted(v for (v,) in con.execute(
            f"SELECT pago FROM (SELECT DISTINCT * FROM detallecita) WHERE id_metodopago = {r.id_metodopago}").fetchall())
        n = len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            share = sum(x <= v for x in vals) / n
            assert vals[0] <= v <= vals[-1]
            # within 0.01, or the value's own tie block straddles the quantile
            below = sum(x < v for x in vals) / n
            assert abs(share - q) <= 0.01 or below <= q <= share


def test_top_drugs_heavy_hitters(spark, root):
    base = f"{root}/sf0.01"
    con = duck(base)
    total = con.execute("SELECT count(*) FROM receta").fetchone()[0]
    exact = dict(con.execute("SELECT id_medicamento, count(*) FROM receta GROUP BY 1").fetchall())
    got = {r.id_medicamento: r.veces_aprox for r in estimates.approx_top_drugs(spark, base).collect()}
    must = {k for k, v in exact.items() if v >= 0.01 * total}
    assert must <= set(got) and 1 in got
    for k, v in got.items():
        assert exact[k] >= 0.009 * total and abs(v - exact[k]) <= 0.01 * total


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stratified_sample_bounds(spark, root, folder):
    base = f"{root}/{folder}"
    sample = estimates.stratified_appointment_sample(spark, base)
    rows = sample.collect()
    assert len({r.id_cita for r in rows}) == len(rows)
    current = HospitalData(spark, base).cita()
    sizes = dict(current.groupBy("estado").count().collect())
    picked = dict(sample.groupBy("estado").count().collect())
    for estado, n in sizes.items():
        k = picked.get(estado, 0)
        if 0.01 * n >= 100:
            assert 0.5 * 0.01 * n <= k <= 1.5 * 0.01 * n
        else:
            assert k >= 1
    # sampled rows are unchanged current rows
    assert sample.exceptAll(current).count() == 0


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_cancellation_model_is_calibrated_on_scored_period(spark, root):
    base = f"{root}/sf0.01"
    got = models.cancellation_model(spark, base)
    cita = HospitalData(spark, base).cita()
    labelled = models.cancellation_training_rows(cita, __import__("datetime").date(2026, 6, 30)).where(
        F.col("fechahora") >= F.lit("2026-01-01"))
    joined = got.join(labelled.select("id_cita", "y"), "id_cita").collect()
    scored_ids = {r.id_cita for r in got.collect()}
    expected_ids = {r.id_cita for r in cita.where((F.col("fechahora") >= F.lit("2026-01-01"))
                                                  & (F.col("fechahora") < F.lit("2026-06-30"))).collect()}
    assert scored_ids == expected_ids
    probs = [r.probabilidad for r in joined]
    assert all(0.0 <= p <= 1.0 for p in probs)
    share = sum(r.y for r in joined) / len(joined)
    assert abs(sum(probs) / len(probs) - share) <= 0.03
    assert _auc([(r.probabilidad, int(r.y)) for r in joined]) >= 0.48


def test_length_of_stay_beats_global_mean_on_held_out_stays(spark, root):
    base = f"{root}/sf0.01"
    h = HospitalData(spark, base)
    done = models.discharged_stays(models._stay_frame(h))
    held = F.pmod(F.xxhash64("id_hospitalizacion"), F.lit(5)) == 0
    train, test = done.where(~held), done.where(held)
    pred = models.fit_and_predict_stay_length(train, test.withColumnRenamed("dias", "real")
                                              .withColumn("dias", F.lit(None).cast("double")))
    rows = pred.join(test.select("id_hospitalizacion", "dias"), "id_hospitalizacion").collect()
    mean = train.agg(F.avg("dias")).first()[0]
    mae_model = sum(abs(r.dias_previstos - r.dias) for r in rows) / len(rows)
    mae_mean = sum(abs(mean - r.dias) for r in rows) / len(rows)
    assert mae_model < mae_mean
