"""Publishing the tables as bucketed catalog tables for repeated runs.

Most reports collapse appointment versions by ``id_cita`` and join the
appointment lines to the appointments on ``id_cita``; prescriptions are
grouped and joined by ``id_detallecita``.  Writing those tables once as
catalog tables bucketed (and sorted) on those keys lets every later run
group and join them without shuffling the facts.  Reports read them with
``base = "catalog:<database>"``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from clinicflow.schema import SCHEMAS
from clinicflow.sources.tables import read_table

# table -> bucketing key (tables not listed are written without buckets)
BUCKET_KEYS = {
    "cita": "id_cita",
    "detallecita": "id_cita",
    "receta": "id_detallecita",
    "hospitalizacion": "id_hospitalizacion",
    "persona": "id_persona",
    "personacontacto": "id_persona",
}


def publish_tables(spark: SparkSession, base: str, database: str, buckets: int = 64) -> list[str]:
    """Copy every table under ``base`` into ``database`` as catalog tables, bucketing the big ones.

    Choose ``buckets`` so one bucket of the largest table is a few hundred MB.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in SCHEMAS:
        writer = read_table(spark, base, name).write.mode("overwrite").format("parquet")
        key = BUCKET_KEYS.get(name)
        if key:
            writer = writer.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(f"{database}.{name}")
    return [f"{database}.{name}" for name in SCHEMAS]
