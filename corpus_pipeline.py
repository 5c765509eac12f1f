"""From raw documents to token ids: the corpus pipeline, stage by stage.

Each stage takes the session, the documents that the stage before kept and the
folder of the corpus tables.  All but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.llm.language import in_known_language
from clinicflow.llm.mixing import mixed_documents
from clinicflow.llm.near_duplicates import without_near_duplicates
from clinicflow.llm.sentencepiece_ids import encoded_documents
from clinicflow.llm.tables import read
from clinicflow.session import new_work_dir

STAGES = [
    ("language", in_known_language),
    ("near duplicates", without_near_duplicates),
    ("mix of sources", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Take the corpus in ``base`` through all stages, each stored before the next begins."""
    docs, folder = read(spark, base, "documents"), new_work_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
