"""Bulk loads and the integrity report against their reference SQL."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from clinicflow.plans import care, integrity, operations
from clinicflow.plans.integrity import integrity_report
from clinicflow.schema import SCHEMAS
from clinicflow.sources import loaders
from clinicflow.sources.tables import read_table
from clinicflow.sqlfiles import reference_sql
from tests.oracle import assert_same, duck

LOADS = {
    "load_reference_tables": loaders.load_reference_tables,
    "load_persons": loaders.load_persons,
    "load_medical_staff": loaders.load_medical_staff,
    "load_appointments": loaders.load_appointments,
    "load_stays": loaders.load_stays,
    "bulk_load": loaders.bulk_load,
}

CHECKS = ["check_primary_key", "check_unique", "check_not_null", "check_foreign_key",
          "check_allowed_values", "check_date_order", "check_value_bounds"]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(LOADS))
def test_load_counts_match_reference_sql(spark, root, scratch, folder, name):
    base = f"{root}/{folder}"
    got = LOADS[name](spark, base, out=f"{scratch}/load")
    assert_same(got, duck(base), reference_sql(name))
    for r in got.collect():
        assert r.leidas == r.repetidas + r.aceptadas + r.rechazadas


def test_load_writes_accepted_and_quarantine(spark, root, scratch):
    base = f"{root}/odd"
    out = f"{scratch}/stays"
    counts = loaders.load_stays(spark, base, out=out).collect()[0]
    written = spark.read.parquet(f"{out}/hospitalizacion")
    assert written.where("estado_carga = 'aceptada'").count() == counts.aceptadas
    rejected = written.where("estado_carga = 'rechazada'")
    assert rejected.count() == counts.rechazadas
    assert rejected.where(F.col("motivo_rechazo").isNull()).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_integrity_report_matches_reference_sql(spark, root, scratch, folder):
    base = f"{root}/{folder}"
    got = integrity_report(spark, base, out=f"{scratch}/violations")
    assert_same(got, duck(base), reference_sql("integrity_report"))


@pytest.mark.parametrize("name", CHECKS)
def test_each_constraint_kind_matches_reference_sql(spark, root, name):
    base = f"{root}/odd"
    assert_same(getattr(integrity, name)(spark, base), duck(base), reference_sql(name))


def _export_csv(spark, base, folder, names):
    for name in names:
        (spark.read.parquet(f"{base}/{name}.parquet").write.option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(f"{folder}/{name}.csv"))


@pytest.mark.parametrize("name,tables", [
    ("load_stays", ["hospitalizacion"]),
    ("load_appointments", ["cita", "detallecita", "receta"]),
    ("load_reference_tables", ["catalogo", "medicamento", "habitacion", "existencia"]),
])
def test_load_from_text_exports_matches_parquet_load(spark, root, scratch, name, tables):
    base = f"{root}/odd"
    _export_csv(spark, base, f"{scratch}/raw", tables)
    from_csv = LOADS[name](spark, base, out=f"{scratch}/a", raw=f"{scratch}/raw", fmt="csv")
    from_parquet = LOADS[name](spark, base, out=f"{scratch}/b")
    assert sorted(from_csv.collect()) == sorted(from_parquet.collect())


def test_unconvertible_text_is_quarantined(spark, root, scratch):
    base = f"{root}/odd"
    _export_csv(spark, base, f"{scratch}/raw", ["hospitalizacion"])
    # a made-up feed row with an impossible admission date
    bad = spark.createDataFrame(
        [("999999999", "1", "1", "1", "2025-02-30", None, "2025-03-01 08:00:00")],
        "id_hospitalizacion string, id_paciente string, id_habitacion string, id_medico string, "
        "fechaingreso string, fechaalta string, registrado string")
    bad.write.option("header", True).mode("append").csv(f"{scratch}/raw/hospitalizacion.csv")
    before = loaders.load_stays(spark, base, out=f"{scratch}/p").first()
    after = loaders.load_stays(spark, base, out=f"{scratch}/c", raw=f"{scratch}/raw", fmt="csv").first()
    assert after.leidas == before.leidas + 1 and after.rechazadas == before.rechazadas + 1
    q = spark.read.parquet(f"{scratch}/c/hospitalizacion").where("id_hospitalizacion = 999999999")
    assert [r.motivo_rechazo for r in q.collect()] == ["tipo_invalido"]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_report_on_loaded_tables_matches_reference_sql(spark, root, folder):
    base = f"{root}/{folder}"
    assert_same(loaders.report_on_loaded_tables(spark, base), duck(base), reference_sql("report_on_loaded_tables"))


def test_every_report_runs_on_a_loaded_folder(spark, root, scratch):
    loaders.bulk_load(spark, f"{root}/odd", out=f"{scratch}/all")
    for name in SCHEMAS:
        assert read_table(spark, f"{scratch}/all", name).count() > 0
    for job in (operations.exams_by_type, operations.stock_movements, operations.discharge_patient, care.patient_history,
                care.exam_value_trends, integrity_report):
        job(spark, f"{scratch}/all").write.format("noop").mode("overwrite").save()


@pytest.mark.parametrize("load, wide", [
    (loaders.load_appointments, {"detallecita": "motivo", "receta": "dosis"}),
    (loaders.load_ward_records, {"resultadoexamen": "resultado", "movimientoalmacen": "fecha"})])
def test_whole_rows_are_shuffled_once(spark, root, monkeypatch, load, wide):
    plans = {}
    write = loaders.BulkLoad.write

    def planned(job, name, rows, *args, **kwargs):
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            rows.explain("formatted")
        plans[name] = text.getvalue()
        write(job, name, rows, *args, **kwargs)

    monkeypatch.setattr(loaders.BulkLoad, "write", planned)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")  # persons are too many to send, as in large tables
    try:
        load(spark, f"{root}/sf0.01")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    for name, column in wide.items():
        shuffled = re.findall(rf"\) Exchange\nInput \[\d+\]: \[[^\n]*\b{column}#[^\n]*\nArguments: ([^\n]*)", plans[name])
        # the formulary has a fixed size: with the usual limit it is sent whole
        shuffled = [how for how in shuffled if not how.startswith("hashpartitioning(id_medicamento#")]
        assert len(shuffled) == 1, (name, shuffled)
