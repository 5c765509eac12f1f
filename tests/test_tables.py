"""What the table reader takes, counts and reads."""

import pytest

from clinicflow.functions import metrics
from clinicflow.plans import reports
from clinicflow.session import checkpoint_root
from clinicflow.sources import loaders
from clinicflow.sources.tables import HospitalData, read_table


def test_reports_run_on_loaded_tables_without_rejected_rows(spark, root, scratch):
    out = f"{scratch}/loaded"
    counts = {r.tabla: r.aceptadas for r in loaders.bulk_load(spark, f"{root}/odd", out).collect()}
    assert {name: read_table(spark, out, name).count() for name in counts} == counts
    assert counts["persona"] < HospitalData(spark, f"{root}/odd").persona().dropDuplicates().count()
    assert reports.latest_appointment(spark, out).count() > 0


def test_row_count_follows_a_table_that_grows(spark, scratch):
    room = "id_habitacion long, numero string, disponible boolean"
    for n in (3, 50):
        spark.createDataFrame([(i, str(i), True) for i in range(n)], room).write.mode("overwrite").parquet(
            f"{scratch}/habitacion.parquet")
        assert HospitalData(spark, scratch).row_count("habitacion") == n


def test_only_needed_appointment_columns_are_read(spark, root):
    plan = metrics.completed_appointments(spark, f"{root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "estado" in plan and "fechahora" not in plan.replace("Relation", "\nRelation").split("Relation")[0]
    scans = metrics.completed_appointments(spark, f"{root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    cita = [s for s in scans.split("ReadSchema: ") if s.startswith("struct<id_cita")]
    assert cita and all("fechahora" not in s.split(">")[0] and "id_persona" not in s.split(">")[0] for s in cita)


def test_a_cluster_needs_a_shared_folder():
    class Session:
        class conf:
            @staticmethod
            def get(name, default=None):
                return {"spark.sql.warehouse.dir": "file:/tmp/warehouse"}.get(name, default)

        class sparkContext:
            master = "spark://host:7077"

            @staticmethod
            def getCheckpointDir():
                return None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(Session)
    Session.sparkContext.master = "local[2]"
    assert checkpoint_root(Session) == "file:/tmp/warehouse"
