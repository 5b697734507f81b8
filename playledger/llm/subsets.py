"""Split, sample and filter documents by id."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.scratch import materialize_observed

# Broadcasting this many ids takes about 100 MB on each executor.
MAX_BROADCAST_IDS = 3_000_000


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, which is excluded from training and used to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def sample_by_id(rows: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample of at most `size` rows, selected by id hash."""
    return rows.orderBy(F.xxhash64("doc_id"), *rows.columns).limit(size)


@dataclass(frozen=True)
class IdSet:
    """Document ids and their count. Uses a broadcast join up to `MAX_BROADCAST_IDS` and a shuffle join above that."""

    ids: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame) -> "IdSet":
        ids, metrics = materialize_observed(rows.select("doc_id"))
        return cls(ids, metrics["rows"])

    def keep(self, docs: DataFrame) -> DataFrame:
        return self._join(docs, "left_semi")

    def drop(self, docs: DataFrame) -> DataFrame:
        return self._join(docs, "left_anti")

    def _join(self, docs: DataFrame, how: str) -> DataFrame:
        ids = self.ids.toDF("id")
        return docs.join(
            F.broadcast(ids) if self.size <= MAX_BROADCAST_IDS else ids,
            docs.doc_id == ids.id,
            how,
        )
