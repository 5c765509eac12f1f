"""Raw text feeds: exact round trip through CSV, and flagged conversion failures."""

import pytest

from clinicflow.schema import SCHEMAS
from clinicflow.sources.raw import coerce_types, read_raw_csv, table_inventory
from clinicflow.sources.tables import read_table


@pytest.mark.parametrize("name", ["cita", "detallecita", "catalogo", "habitacion", "personacontacto", "medicamento"])
def test_csv_round_trip_is_exact(spark, root, scratch, name):
    base = f"{root}/odd"
    typed = read_table(spark, base, name)
    (typed.write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(f"{scratch}/{name}"))
    back = coerce_types(read_raw_csv(spark, f"{scratch}/{name}", name), name)
    assert back.where("size(errores_tipo) > 0").count() == 0
    back = back.drop("errores_tipo")
    assert back.exceptAll(typed).count() == 0 and typed.exceptAll(back).count() == 0


def test_bad_literals_are_flagged_not_lost(spark):
    # made-up feed rows: one clean, one with an impossible date, bad money and a bad time
    rows = [("1", "especialidad", "7", "Cardiología", None, None),
            ("2", "turno", "x9", "Noche", "23:00:00", "25:61:00")]
    raw = spark.createDataFrame(rows, "id_catalogo string, dominio string, codigo string, nombre string, "
                                      "horainicio string, horafin string")
    got = {r.id_catalogo: r for r in coerce_types(raw, "catalogo").collect()}
    assert got[1].errores_tipo == [] and got[1].codigo == 7
    assert set(got[2].errores_tipo) == {"codigo", "horafin"}
    assert got[2].codigo is None and got[2].horainicio == "23:00:00" and got[2].horafin is None

    money = spark.createDataFrame([("5", "1", "x", "1", "58.9"), ("6", "1", "x", "1", "12,5")],
                                  "id_detallecita string, id_cita string, motivo string, "
                                  "id_metodopago string, pago string")
    got = {r.id_detallecita: r for r in coerce_types(money, "detallecita").collect()}
    assert str(got[5].pago) == "58.90" and got[5].errores_tipo == []
    assert got[6].pago is None and got[6].errores_tipo == ["pago"]

    stays = spark.createDataFrame([("1", "2", "3", "4", "2025-02-31", None, "2025-01-01 10:00:00")],
                                  "id_hospitalizacion string, id_paciente string, id_habitacion string, "
                                  "id_medico string, fechaingreso string, fechaalta string, registrado string")
    assert coerce_types(stays, "hospitalizacion").first().errores_tipo == ["fechaingreso"]


def test_table_inventory_counts_rows(spark, root):
    base = f"{root}/sf0.001"
    got = {r.tabla: r.filas for r in table_inventory(spark, base).collect()}
    assert got["cita"] == spark.read.parquet(f"{base}/cita.parquet").count()
    assert set(got) == set(SCHEMAS)


def test_tables_may_be_folders(spark, root, scratch):
    # a table stored as a folder of files, as on a cluster
    spark.read.parquet(f"{root}/sf0.001/habitacion.parquet").repartition(3).write.parquet(f"{scratch}/habitacion")
    got = read_table(spark, scratch, "habitacion")
    assert got.count() == spark.read.parquet(f"{root}/sf0.001/habitacion.parquet").count()


def test_part_of_a_date_is_no_date(spark):
    # made-up feed rows
    rows = [("1", "2", "3", "4", day, None, at) for day, at in [
        ("2025", "2025-01-01 10:00:00"), ("2025-3", "2025-01-01"), ("2025-01-01T10", "2025-01-01T10:00"),
        ("2025-01-31", "2025-01-01 10:00:00.5")]]
    raw = spark.createDataFrame(rows, "id_hospitalizacion string, id_paciente string, id_habitacion string, "
                                      "id_medico string, fechaingreso string, fechaalta string, registrado string")
    got = [sorted(r.errores_tipo) for r in coerce_types(raw, "hospitalizacion").collect()]
    assert got == [["fechaingreso"], ["fechaingreso", "registrado"], ["fechaingreso"], []]
