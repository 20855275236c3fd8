"""Small document tables for the corpus operators."""

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


@pytest.fixture
def documents(spark):
    """Make a documents table from texts or (doc_id, text[, source]) rows; ids count from 0."""

    def make(rows):
        full = []
        for i, row in enumerate(rows):
            doc_id, text, source = (*row, "web")[:3] if isinstance(row, tuple) else (i, row, "web")
            full.append((doc_id, text, "en", source, None if text is None else len(text)))
        return spark.createDataFrame(full, DOCUMENTS)

    return make


@pytest.fixture
def stored(scratch, documents):
    """Store a documents table and return its data folder, for queries that take one."""
    import uuid

    def write(rows):
        data = f"{scratch}/{uuid.uuid4().hex}"
        (rows if hasattr(rows, "write") else documents(rows)).write.parquet(f"{data}/documents.parquet")
        return data

    return write
