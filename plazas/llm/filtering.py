"""Remove documents by id without shuffling their texts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plazas.operators.joins import sized_broadcast
from plazas.session import materialise


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """``documents`` less those whose ``doc_id`` is in ``rejected``, with all
    columns. The ids are broadcast when their counted size allows it."""
    ids = materialise(rejected.select("doc_id").distinct())
    return documents.join(sized_broadcast(ids, ids.count()), "doc_id", "left_anti").select(documents.columns)
