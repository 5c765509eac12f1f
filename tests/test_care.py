"""Patient care and ward planning against reference SQL, and with one patient who holds most events."""

import pytest
from pyspark.sql import functions as F

from clinicflow.operators.ids import row_number_in_group
from clinicflow.plans import care, operations
from clinicflow.sqlfiles import reference_sql
from tests.oracle import assert_same, duck

JOBS = {f.__name__: f for f in (care.patient_history, care.appointment_conflicts, care.exam_value_trends,
                                care.doctor_workload_by_shift, operations.room_stays_after_discharge, operations.reorder_points)}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, root, folder, name):
    base = f"{root}/{folder}"
    assert_same(JOBS[name](spark, base), duck(base), reference_sql(name))


def test_numbers_within_a_hot_group_span_slices(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id") % 50).alias("g"),
                                    F.pmod(F.xxhash64("id"), F.lit(10**9)).alias("t"), "id")
    got = {r.id: r.n for r in row_number_in_group(rows, "g", ["t", "id"], "n", slices=9).collect()}
    want, seen = {}, {}
    for r in sorted(rows.collect(), key=lambda r: (r.g, r.t, r.id)):
        want[r.id] = seen[r.g] = seen.get(r.g, 0) + 1
    assert got == want


def test_measurements_in_odd_texts(spark):
    texts = ["GLUCOSA :  92,5 mg/dL, normal; Glucosa: 80mg/dL", "  : 5 x; sin datos; pH: 7", "a\tb: 3.50 , alto;;urea:", None]
    rows = [(1, 1, t, None, i) for i, t in enumerate(texts)]  # made-up result texts
    df = spark.createDataFrame(rows, "id_persona long, t long, resultado string, registrado timestamp_ntz, id_resultadoexamen long")
    got = [(r.medida, r.unidad, r.valor) for r in care.measurements(df).orderBy("orden").collect()]
    assert got == [("glucosa", "mg/dl", 92.5), ("glucosa", "mg/dl", 80.0), ("ph", "", 7.0), ("a b", "", 3.5)]


def test_dates_meet_ranges_without_pairing_all(spark, root):
    plan = care.appointment_conflicts(spark, f"{root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
