"""Tables that are kept current by rewriting only the buckets a change touches.

Every table is stored in buckets, each of which has two places.  New content goes to
the place that isn't in use, and one short record of the places in use, written last,
makes all changes of a batch count at once.  A batch that stops halfway leaves the
old content in use, and running it again gives the same result as running it once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from threadcluster.sources.manifest import read_if_present


def hash_bucket(key: str, buckets: int) -> Column:
    """The bucket of a row by its key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class BucketTables:
    """Bucketed tables below ``path``, each with its schema, that change together.

    ``batch`` is the number of the last batch that counts, or None before the first.
    """

    def __init__(self, spark: SparkSession, path: str, **schemas: T.StructType):
        self._spark, self._path, self._schemas = spark, path, schemas
        self._places: dict[str, dict[int, int]] = {name: {} for name in schemas}
        self.batch: int | None = None
        records = read_if_present(spark, f"{path}/batches")
        if records is not None:
            self.batch = records.agg(F.max("batch")).first()[0]
            for r in records.where(F.col("batch") == self.batch).collect():
                self._places[r["name"]][r["bucket"]] = r["place"]

    def size(self, name: str) -> int:
        """The number of buckets that the table has so far."""
        return len(self._places[name])

    def read(self, name: str, buckets: Sequence[int] | None = None) -> DataFrame:
        """The rows in use, of all buckets or of some; only their folders are scanned."""
        places = self._places[name]
        used = {b: p for b, p in places.items() if buckets is None or b in {*buckets}}
        schema = self._schemas[name]
        if not used:
            return self._spark.createDataFrame([], schema)
        stored = T.StructType([*schema.fields, T.StructField("is_row", T.BooleanType()),
                               T.StructField("place", T.IntegerType()), T.StructField("bucket", T.IntegerType())])
        in_place = [F.col("bucket").isin([b for b, p in used.items() if p == place]) & (F.col("place") == place)
                    for place in (0, 1)]
        rows = self._spark.read.schema(stored).parquet(f"{self._path}/{name}")
        return rows.where((in_place[0] | in_place[1]) & F.col("is_row")).select(*schema.names)

    def replace(self, name: str, rows: DataFrame, bucket: Column, buckets: Sequence[int]) -> None:
        """Write ``rows`` as the whole new content of ``buckets``; it counts from the next :meth:`commit` on.

        Later reads through this object see it at once.  Large buckets are spread
        over several tasks.
        """
        places = {b: 1 - self._places[name].get(b, 1) for b in buckets}
        if not places:
            return
        # An empty row for each bucket makes Spark replace buckets that have lost all their rows.
        marks = self._spark.createDataFrame([(b, False) for b in places], "bucket int, is_row boolean")
        full = (rows.select(*self._schemas[name].names, bucket.alias("bucket"), F.lit(True).alias("is_row"))
                .unionByName(marks, allowMissingColumns=True))
        second = F.col("bucket").isin([b for b, p in places.items() if p])
        (full.withColumn("place", second.cast("int")).hint("rebalance", "bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("place", "bucket").parquet(f"{self._path}/{name}"))
        self._places[name].update(places)

    def commit(self, batch: int) -> None:
        """Let everything replaced so far count, as the result of ``batch``."""
        rows = [(name, b, p) for name, places in self._places.items() for b, p in places.items()]
        (self._spark.createDataFrame(rows, "name string, bucket int, place int").coalesce(1)
         .write.mode("overwrite").parquet(f"{self._path}/batches/batch={batch}"))
        self.batch = batch


def buckets_of(rows: DataFrame, bucket: Column) -> list[int]:
    """The buckets that ``rows`` fall into."""
    return sorted(r[0] for r in rows.select(bucket.alias("bucket")).distinct().collect())
