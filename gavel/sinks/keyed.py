"""A table whose rows are replaced by key, at the cost of the changes alone.

Rows lie in buckets by the hash of their key.  A bucket is a base file set and
the changes since, which readers merge.  When a bucket has many changes, they
are merged with its base into a new one; other buckets stay as they are.  What
counts is named in a commit log, so writers can work side by side and an
unfinished write is never seen.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.operators.schedule import replace_by_key
from gavel.sinks.log import CommitLog, View

BUCKETS = 32
# A bucket with more changes than this gets a new base.
MOST_CHANGES = 8
_PLACE = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("commit_id", T.StringType())])


class KeyedTable:
    """The keyed table under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.files = f"{path}/files"
        self.log = CommitLog(spark, f"{path}/log")

    def exists(self) -> bool:
        return bool(self.log.view().get("about"))

    def note(self, name: str):
        """What the last upsert that had a note of this name left there."""
        return self.log.view().get("notes", {}).get(name)

    def read(self) -> DataFrame:
        """The current rows; the table must have been written before."""
        view = self.log.view()
        return self._merged(view, sorted(view.get("buckets", {}))).drop("bucket")

    def upsert(self, updates: DataFrame, key: list[str], notes: dict | None = None) -> None:
        """Let rows of ``updates``, which must be unique on ``key``, replace those with the same key whole.

        Columns are those of the first write.  ``notes`` count from the same moment as the rows.
        """
        about = self.log.view().get("about") or {"key": key, "schema": updates.schema.json()}
        names = T.StructType.fromJson(json.loads(about["schema"])).fieldNames()
        commit_id = self._write(updates.select(*names, self._bucket(key).alias("bucket")))
        touched = [str(r.bucket) for r in self._files(_PLACE, [commit_id]).select("bucket").distinct().collect()]

        def change(view: View) -> View:
            buckets = view.get("buckets", {})
            return {
                "about": about,
                "buckets": {b: [*buckets.get(b, []), commit_id] for b in touched},
                "notes": notes or {},
            }

        view = self.log.update(change)
        full = [b for b in touched if len(view["buckets"][b]) > MOST_CHANGES + 1]
        if full:
            self._compact(view, full)

    def _bucket(self, key: list[str]) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(BUCKETS)).cast("int")

    def _write(self, rows: DataFrame) -> str:
        commit_id = uuid.uuid4().hex
        rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self.files}/commit_id={commit_id}")
        return commit_id

    def _files(self, schema: T.StructType, commits: Iterable[str]) -> DataFrame:
        paths = [f"{self.files}/commit_id={c}" for c in sorted(set(commits))]
        return self.spark.read.schema(schema).option("basePath", self.files).parquet(*paths)

    def _merged(self, view: View, buckets: list[str]) -> DataFrame:
        """Rows of some buckets: the first write of each, with later ones over it."""
        about, commits = view["about"], view.get("buckets", {})
        schema = T.StructType(T.StructType.fromJson(json.loads(about["schema"])).fields + _PLACE.fields)
        rows = self._files(schema, [c for b in buckets for c in commits[b]])

        def at(place: int, commit_id: str) -> Column:
            there = [int(b) for b in buckets if commits[b][place : place + 1] == [commit_id]]
            return (F.col("commit_id") == commit_id) & F.col("bucket").isin(there)

        def any_of(conditions: list[Column]) -> Column:
            found = F.lit(False)
            for condition in conditions:
                found = found | condition
            return found

        first = {commits[b][0] for b in buckets}
        base = rows.filter(any_of([at(0, c) for c in sorted(first)]))
        later = sorted({(i, c) for b in buckets for i, c in enumerate(commits[b]) if i})
        if not later:
            return base.drop("commit_id")
        order = F.coalesce(*[F.when(at(i, c), i) for i, c in later])
        names = [c for c in rows.columns if c != "commit_id"]
        latest = (
            rows.withColumn("_order", order)
            .filter(any_of([at(i, c) for i, c in later]))
            .groupBy(*about["key"])
            .agg(F.max_by(F.struct(*names), "_order").alias("row"))
            .select("row.*")
        )
        return replace_by_key(base.select(*names), latest, about["key"])

    def _compact(self, view: View, buckets: list[str]) -> None:
        """Give buckets a new base made of all they hold in ``view``; changes that came since stay."""
        commit_id = self._write(self._merged(view, buckets))
        merged = {b: len(view["buckets"][b]) for b in buckets}

        def change(now: View) -> View | None:
            left = [b for b in buckets if now["buckets"][b][: merged[b]] == view["buckets"][b]]
            return {"buckets": {b: [commit_id, *now["buckets"][b][merged[b] :]] for b in left}} if left else None

        self.log.update(change)
