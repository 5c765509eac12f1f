import os
import tempfile

import pytest

from clinicflow.llm.tables import tokenizer_file


@pytest.fixture(scope="session")
def byte_bpe():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture()
def corpus(spark):
    """Writes rows as the tables of a corpus folder and returns the folder."""
    base = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")

    def write(schema="doc_id long, text string, lang string, source string, n_chars long", name="documents",
              rows=()):
        spark.createDataFrame(list(rows), schema).write.parquet(os.path.join(base, f"{name}.parquet"))
        return base

    return write
