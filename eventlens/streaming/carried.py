"""Tables of state that one micro-batch of a stream leaves to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class CarriedTable:
    """State in one Parquet folder per micro-batch.

    Each batch reads what the batch before it left and writes a version of its
    own. A batch that is repeated after a failure finds the same state again
    and replaces its version, so the result doesn't depend on restarts. A
    version is removed when no batch can ask for it any more, unless an
    earlier run of the stream wrote it.
    """

    def __init__(self, folder: str, schema: str):
        self.folder, self.schema = folder, schema
        self._written: set[int] = set()

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What the previous batch left; empty for the first one."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.folder}/{batch_id - 1}")

    def leave(self, rows: DataFrame, batch_id: int) -> None:
        """Write this batch's version of the whole table."""
        rows.write.mode("overwrite").parquet(f"{self.folder}/{batch_id}")
        self._written.add(batch_id)
        if batch_id - 2 in self._written:
            self._written.remove(batch_id - 2)
            jvm = rows.sparkSession._jvm
            old = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{batch_id - 2}")
            old.getFileSystem(rows.sparkSession._jsc.hadoopConfiguration()).delete(old, True)
