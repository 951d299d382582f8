"""Joins between documents and their metadata that shuffle the document text at most once."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickvalue.llm.groups import get_shuffle_partitions
from clickvalue.llm.rows import deduplicate_by_doc_id, wrap_rows
from clickvalue.operators.joins import get_broadcast_threshold, estimate_table_bytes
from clickvalue.sources.workspace import materialize_bucketed, checkpoint

_DOC_ID_SQL = "CAST(doc_id AS bigint)"


class Corpus:
    """Documents deduplicated by id, for repeated joins with tables that have a unique ``doc_id``.

    A table is broadcast if its estimated size is small enough. The first table too large for that
    causes the documents to be materialized, bucketed by id, so only the tables are shuffled from
    then on. ``texts`` holds ``doc_id`` and ``text`` for the rows where neither is null.
    """

    def __init__(self, documents: DataFrame) -> None:
        documents = deduplicate_by_doc_id(documents)
        self._rows = wrap_rows(documents, doc_id=_DOC_ID_SQL)
        # Avoid selecting from the struct: Catalyst would repeat the filter for each of its fields.
        self.texts = documents.selectExpr(f"{_DOC_ID_SQL} AS doc_id", "text").dropna()

    def join_texts(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``texts`` with ``df`` on ``doc_id``."""
        df, is_broadcast = self._measured(df)
        texts_df = (
            self.texts
            if is_broadcast
            else self._stored.select("doc_id", "row.text").dropna()
        )
        return texts_df.join(df, "doc_id", how)

    def join_rows(self, df: DataFrame) -> DataFrame:
        """Left join every ``row`` struct, as built by ``wrap_rows``, with ``df`` on ``doc_id``."""
        df, is_broadcast = self._measured(df)
        if is_broadcast:
            return self._rows.join(df, "doc_id", "left")
        joined_df = self._stored.join(df, "doc_id", "left")
        return joined_df.unionByName(
            self._rows.filter("doc_id IS NULL"), allowMissingColumns=True
        )

    def _measured(self, df: DataFrame) -> tuple[DataFrame, bool]:
        """Return ``df`` checkpointed with a size-based join hint, and whether it is broadcast."""
        df = checkpoint(df)
        size_bytes = estimate_table_bytes(df)
        threshold = get_broadcast_threshold(df)
        if size_bytes <= threshold:
            return F.broadcast(df), True
        # A shuffle hash join avoids sorting the texts, but holds one bucket of `df` in memory.
        return (
            df.hint(
                "shuffle_hash" if size_bytes <= self._buckets * threshold else "merge"
            ),
            False,
        )

    @cached_property
    def _buckets(self) -> int:
        max_buckets = int(
            self.texts.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        return min(
            max(self.texts.rdd.getNumPartitions(), get_shuffle_partitions(self.texts)),
            max_buckets,
        )

    @cached_property
    def _stored(self) -> DataFrame:
        # Null join keys never match and would cause skew by all hashing to one bucket.
        return materialize_bucketed(
            self._rows.filter("doc_id IS NOT NULL"), "doc_id", self._buckets
        )
