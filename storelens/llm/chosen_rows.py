"""Reducing a table of documents to chosen ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(docs: DataFrame, chosen: DataFrame, text_key: Column) -> DataFrame:
    """The rows of ``docs`` whose doc_id and text are in ``chosen``, each once.

    ``text_key`` works out the second column of ``chosen`` from a row. An id
    that stands for two texts loses neither, and null ids match null ids.
    """
    second = chosen.columns[1]
    chosen = chosen.distinct().select(F.col("doc_id").alias("doc_id_"), F.col(second).alias("text_"))
    keyed = docs.select("*", text_key.alias("text_key_"))
    same = keyed["doc_id"].eqNullSafe(chosen["doc_id_"]) & (keyed["text_key_"] == chosen["text_"])
    return keyed.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "text_key_"]).select(*docs.columns)
