"""Results stay exact when one patient, one doctor and one drug carry a third of the rows.

The skewed copy is derived from the dirty sample: a third of the appointments
are moved onto one patient and one doctor, a third of the prescriptions onto
one drug.  Every query below must still agree with its reference SQL.
"""

import os

import pytest
from pyspark.sql import functions as F

from clinicflow.functions import metrics as m
from clinicflow.plans import analytics as a
from clinicflow.plans import reports as r
from clinicflow.sqlfiles import reference_sql
from tests.oracle import assert_same, duck

QUERIES = {
    "latest_appointment": (r.latest_appointment, True),
    "recent_patients_top10": (r.recent_patients_top10, True),
    "appointment_payments": (r.appointment_payments, False),
    "top_prescribed_drugs": (r.top_prescribed_drugs, True),
    "total_paid_by_person": (m.total_paid_by_person, False),
    "average_payment": (m.average_payment, False),
    "doctor_activity_summary": (a.doctor_activity_summary, False),
    "patient_first_visit_cohorts": (a.patient_first_visit_cohorts, False),
    "readmissions_within_30_days": (a.readmissions_within_30_days, False),
    "revenue_per_patient_percentiles": (a.revenue_per_patient_percentiles, False),
    "top_reasons_by_specialty": (a.top_reasons_by_specialty, False),
}


@pytest.fixture(scope="module")
def skewed(spark, root, tmp_path_factory):
    src = f"{root}/odd"
    folder = str(tmp_path_factory.mktemp("skewed"))
    hot = F.pmod(F.xxhash64("id_cita"), F.lit(3)) == 0
    cita = spark.read.parquet(f"{src}/cita.parquet")
    cita = (cita.withColumn("id_persona", F.when(hot, F.lit(1)).otherwise(F.col("id_persona")))
            .withColumn("id_medico", F.when(hot, cita.agg(F.min("id_medico")).first()[0])
                        .otherwise(F.col("id_medico"))))
    receta = spark.read.parquet(f"{src}/receta.parquet")
    receta = receta.withColumn("id_medicamento", F.when(
        F.pmod(F.xxhash64("id_receta"), F.lit(3)) == 0, F.lit(1)).otherwise(F.col("id_medicamento")))
    stays = spark.read.parquet(f"{src}/hospitalizacion.parquet")
    stays = stays.withColumn("id_paciente", F.when(
        F.pmod(F.xxhash64("id_hospitalizacion"), F.lit(3)) == 0, F.lit(1)).otherwise(F.col("id_paciente")))
    for name, df in (("cita", cita), ("receta", receta), ("hospitalizacion", stays)):
        df.coalesce(1).write.parquet(f"{folder}/_{name}")
        part = [f for f in os.listdir(f"{folder}/_{name}") if f.endswith(".parquet")][0]
        os.link(f"{folder}/_{name}/{part}", f"{folder}/{name}.parquet")
    for name in os.listdir(src):
        if not os.path.exists(f"{folder}/{name}"):
            os.symlink(f"{src}/{name}", f"{folder}/{name}")
    return folder


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_exact_under_skew(spark, skewed, name):
    fn, ordered = QUERIES[name]
    assert_same(fn(spark, skewed), duck(skewed), reference_sql(name), ordered=ordered)


def test_hot_patient_join_is_split_by_adaptive_execution(spark, skewed):
    """With broadcasts of growing tables off, the hot patient's partition is split."""
    import contextlib
    import io
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        df = r.appointment_payments(spark, skewed)
        rows = df.collect()
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain()
        assert "skew=true" in buf.getvalue()
        assert_same(df, duck(skewed), reference_sql("appointment_payments"))
        assert len(rows) > 0
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
