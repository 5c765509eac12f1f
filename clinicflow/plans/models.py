"""Predictive models trained and scored with Spark ML.

Categorical history (the doctor, the patient, the room) enters as smoothed
target encodings computed with keyed aggregations; training rows use
leave-one-out encodings so a row never sees its own label.  The learners are
Spark ML's distributed logistic and linear regression.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.config import DATA_CUT
from clinicflow.plans.analytics import status_key
from clinicflow.sources.tables import HospitalData

PRIOR_WEIGHT = 20.0


def target_encode(train: DataFrame, score: DataFrame, key: str, label: str, out: str,
                  weight: float = PRIOR_WEIGHT, prior: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Smoothed mean of ``label`` per ``key``: leave-one-out on ``train``, plain on ``score``.

    ``prior`` is the overall mean of ``label`` (computed when not given).
    """
    if prior is None:
        prior = train.agg(F.avg(label)).first()[0] or 0.0
    stats = train.groupBy(key).agg(F.sum(label).alias("_s"), F.count(F.lit(1)).alias("_n"))
    w = F.lit(weight)
    p = F.lit(prior)
    tr = (train.join(stats, key, "left")
          .withColumn(out, (F.col("_s") - F.col(label) + w * p) / (F.col("_n") - 1 + w)).drop("_s", "_n"))
    sc = (score.join(stats, key, "left")
          .withColumn(out, (F.coalesce("_s", F.lit(0.0)) + w * p) / (F.coalesce("_n", F.lit(0)) + w))
          .drop("_s", "_n"))
    return tr, sc


def _slot_features(ts: Column) -> list[Column]:
    return [(F.hour(ts) / 24.0).alias("f_hora"),
            F.dayofweek(ts).isin(1, 7).cast("double").alias("f_finde"),
            (F.month(ts) / 12.0).alias("f_mes")]


# -- cancellations ---------------------------------------------------------------------

def cancellation_training_rows(cita: DataFrame, train_before: date) -> DataFrame:
    """Past appointments with a known ending: cancelled (1) or held (0)."""
    s = status_key()
    return (cita.where((F.col("fechahora") < F.lit(train_before)) & s.isin("cancelada", "realizada", "completada"))
            .withColumn("y", (s == "cancelada").cast("double")))


def fit_and_score_cancellations(train: DataFrame, score: DataFrame) -> DataFrame:
    """Train on labelled appointments, return (id_cita, probabilidad) for ``score`` rows."""
    prior = train.agg(F.avg("y")).first()[0] or 0.0
    tr, sc = target_encode(train, score, "id_medico", "y", "f_medico", prior=prior)
    tr, sc = target_encode(tr, sc, "id_persona", "y", "f_paciente", prior=prior)
    feats = ["f_medico", "f_paciente", "f_hora", "f_finde", "f_mes"]

    def prep(df):
        return df.select("id_cita", "y", "f_medico", "f_paciente", *_slot_features(F.col("fechahora")))

    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    # the learner passes over its input once per iteration: keep it materialised
    data = assembler.transform(prep(tr)).select("y", "features").persist()
    try:
        model = LogisticRegression(labelCol="y", maxIter=25, regParam=0.01).fit(data)
    finally:
        data.unpersist()
    scored = model.transform(assembler.transform(prep(sc.withColumn("y", F.lit(0.0)))))
    return scored.select("id_cita", vector_to_array("probability")[1].alias("probabilidad"))


def cancellation_model(spark: SparkSession, base: str, train_before: date = date(2026, 1, 1),
                       score_until: date = DATA_CUT) -> DataFrame:
    """Chance that an appointment ends cancelled, for appointments in [train_before, score_until).

    Learns from current appointments before ``train_before`` whose status
    (trimmed, lower case) is cancelada, realizada or completada.
    """
    h = HospitalData(spark, base)
    cita = h.cita().select("id_cita", "id_persona", "id_medico", "estado", "fechahora")
    train = cancellation_training_rows(cita, train_before)
    score = cita.where((F.col("fechahora") >= F.lit(train_before)) & (F.col("fechahora") < F.lit(score_until)))
    return fit_and_score_cancellations(train, score)


# -- length of stay ------------------------------------------------------------------------

def _stay_frame(h: HospitalData) -> DataFrame:
    doctors = h.personalmedico().select(F.col("id_personalmedico").alias("id_medico"), "id_especialidad")
    persons = h.persona().select(F.col("id_persona").alias("id_paciente"), "genero")
    return (h.hospitalizacion().join(doctors, "id_medico", "left").join(persons, "id_paciente", "left")
            .withColumn("f_genero_f", (F.col("genero") == "Femenino").cast("double"))
            .fillna(0.0, ["f_genero_f"]))


def fit_and_predict_stay_length(train: DataFrame, score: DataFrame) -> DataFrame:
    """Train on discharged stays (``dias``), return (id_hospitalizacion, id_paciente, dias_previstos)."""
    prior = train.agg(F.avg("dias")).first()[0] or 0.0
    tr, sc = target_encode(train, score, "id_especialidad", "dias", "f_especialidad", 10.0, prior)
    tr, sc = target_encode(tr, sc, "id_habitacion", "dias", "f_habitacion", 10.0, prior)
    tr, sc = target_encode(tr, sc, "id_medico", "dias", "f_medico", 10.0, prior)
    tr, sc = target_encode(tr, sc, "id_paciente", "dias", "f_paciente", 5.0, prior)
    feats = ["f_especialidad", "f_habitacion", "f_medico", "f_paciente", "f_genero_f", "f_mes"]
    assembler = VectorAssembler(inputCols=feats, outputCol="features")

    def prep(df):
        return df.withColumn("f_mes", F.month("fechaingreso") / 12.0)

    data = assembler.transform(prep(tr)).select("dias", "features").persist()
    try:
        model = LinearRegression(labelCol="dias", maxIter=50, regParam=0.1).fit(data)
    finally:
        data.unpersist()
    pred = model.transform(assembler.transform(prep(sc)))
    return pred.select("id_hospitalizacion", "id_paciente",
                       F.greatest(F.col("prediction"), F.lit(0.0)).alias("dias_previstos"))


def discharged_stays(stays: DataFrame) -> DataFrame:
    return (stays.where(F.col("fechaalta").isNotNull() & (F.col("fechaalta") >= F.col("fechaingreso")))
            .withColumn("dias", F.datediff("fechaalta", "fechaingreso").cast("double")))


def length_of_stay_model(spark: SparkSession, base: str) -> DataFrame:
    """Predicted length (days) of every open stay, learned from discharged stays."""
    h = HospitalData(spark, base)
    stays = _stay_frame(h)
    open_stays = stays.where(F.col("fechaalta").isNull()).withColumn("dias", F.lit(None).cast("double"))
    return fit_and_predict_stay_length(discharged_stays(stays), open_stays)
