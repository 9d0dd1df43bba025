"""Build a bounded sample of labelled documents for training the classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from loanlens.llm.runtime import select_id_and_text
from loanlens.sources.literals import small_frame


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a stratified sample with columns ``doc_id``, ``text``, ``label`` and ``weight``.

    ``labels`` has ``doc_id`` and ``label`` columns; labels other than 0 and 1 are ignored. Each
    class contributes up to half of ``max_rows``, selected by a hash of the id, and ``weight`` is
    the inverse of the class's sampling rate. Duplicate rows are included once.
    """
    labels = labels.select(
        col("doc_id").cast("long"), col("label").cast("int")
    ).dropna()
    sample_rows = []
    for label, n_rows in (
        labels.filter("label IN (0, 1)").groupBy("label").count().collect()
    ):
        class_df = labels.filter(col("label") == label).orderBy(xxhash64("doc_id"))
        doc_ids = {row.doc_id for row in class_df.limit(max_rows // 2).collect()}
        sample_rows += [(doc_id, label, n_rows / len(doc_ids)) for doc_id in doc_ids]
    sample_df = small_frame(
        docs.sparkSession, sample_rows, "doc_id long, label int, weight double"
    )
    joined_df = select_id_and_text(docs).join(broadcast(sample_df), "doc_id")
    return joined_df.groupBy(*sample_df.columns).agg(F.max("text").alias("text"))


def collect_sample(sample: DataFrame) -> pa.Table:
    """Collect a ``labelled_sample`` to the driver in a deterministic order."""
    return sample.toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
