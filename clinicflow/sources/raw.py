"""Raw text feeds: reading them and coercing their values to the declared types.

Feeds that arrive as text (CSV exports, all columns strings) are read
without inference and converted column by column with ``try_cast``: a value
that is present in the text but does not convert (``'31/02/2025'`` as a
date, ``'12,5'`` as money) becomes null and the column is named in
``errores_tipo``, so the load can reject the row instead of silently losing
the value.  Money is rounded to its declared two decimals (``58.9`` becomes
``58.90``); times of day must be ``HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.schema import SCHEMAS

TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# A cast alone would take a part for the whole: '2025' for the first of January.
_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
FULL_PATTERNS = {T.DateType: _DAY + "$",
                 T.TimestampNTZType: _DAY + r"[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?$"}
TIME_COLUMNS = {("catalogo", "horainicio"), ("catalogo", "horafin")}


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed CSV export of table ``name`` with every declared column as text."""
    schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in SCHEMAS[name].fields])
    return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)


def _convert(name: str, col: str, target: T.DataType) -> Column:
    text = F.trim(F.col(col))
    if (name, col) in TIME_COLUMNS:
        return F.when(text.rlike(TIME_OF_DAY), text)
    if isinstance(target, T.StringType):
        return F.col(col)
    if isinstance(target, T.BooleanType):
        low = F.lower(text)
        return (F.when(low.isin("true", "t", "1", "yes", "y"), F.lit(True))
                .when(low.isin("false", "f", "0", "no", "n"), F.lit(False)))
    if isinstance(target, T.DecimalType):
        # parse wide, then round to the declared scale; overflow stays null
        wide = text.try_cast(T.DecimalType(38, 10))
        return F.round(wide, target.scale).try_cast(target)
    pattern = FULL_PATTERNS.get(type(target))
    return F.when(text.rlike(pattern), text.try_cast(target)) if pattern else text.try_cast(target)


def coerce_types(raw: DataFrame, name: str) -> DataFrame:
    """Typed columns of table ``name`` plus ``errores_tipo``: columns whose text did not convert."""
    fields = SCHEMAS[name].fields
    converted = [_convert(name, f.name, f.dataType).alias(f.name) for f in fields]
    failed = [F.when(F.col(f.name).isNotNull() & (F.trim(F.col(f.name)) != "") & _convert(name, f.name, f.dataType).isNull(),
                     F.lit(f.name)) for f in fields]
    errors = F.filter(F.array(*failed), lambda x: x.isNotNull())
    return raw.select(*converted, errors.alias("errores_tipo"))


def table_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Every table scanned under its declared schema: rows, declared columns and non-null values."""
    from functools import reduce

    from clinicflow.sources.tables import read_table
    parts = [read_table(spark, base, name).agg(
        F.lit(name).alias("tabla"), F.count(F.lit(1)).alias("filas"),
        F.lit(len(SCHEMAS[name].fields)).cast("int").alias("columnas"),
        sum((F.count(F.col(c)) for c in SCHEMAS[name].fieldNames()), F.lit(0)).cast("long").alias("valores"))
        for name in SCHEMAS]
    return reduce(DataFrame.unionByName, parts)
