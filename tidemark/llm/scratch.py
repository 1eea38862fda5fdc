"""Tables that a job writes between its steps.

They live in the folder that all executors share (``spark.checkpoint.dir``), so
losing an executor costs only the tasks it was running, and no step is computed
twice however many later steps read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import scratch_path


_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Writes steps and removes them when the job has written its result.

    >>> with Scratch(spark) as scratch:
    ...     step = scratch.write(df)
    ...     result = scratch.keep(step.groupBy("k").count())

    ``write`` gives tables that last until the block ends; ``keep`` gives ones
    that outlast it. Only folders made here are removed. With ``drop_shuffles``, the
    shuffle files behind a table go as soon as it is written; Spark keeps them longer.
    ``options`` are those of the Parquet writer.
    """

    def __init__(self, spark: SparkSession, drop_shuffles: bool = False, options: dict[str, str] | None = None):
        self.spark, self.drop_shuffles, self.options = spark, drop_shuffles, options or {}
        self._made: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc: object) -> None:
        while self._made:
            self._remove(self._made.pop())

    def _remove(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)

    def write(self, df: DataFrame, name: str = "step") -> DataFrame:
        path = scratch_path(self.spark, name)
        self._made.append(path)
        return self._store(df, path)

    def keep(self, df: DataFrame, name: str = "result") -> DataFrame:
        return self._store(df, scratch_path(self.spark, name))

    def _store(self, df: DataFrame, path: str) -> DataFrame:
        if self.drop_shuffles:
            before = self.spark.conf.get(_DROP_SHUFFLES)
            self.spark.conf.set(_DROP_SHUFFLES, "true")
            try:
                df.write.options(**self.options).parquet(path)
            finally:
                self.spark.conf.set(_DROP_SHUFFLES, before)
        else:
            df.write.options(**self.options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
