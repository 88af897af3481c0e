"""A write-ahead journal that stages a table's new data until the old data has been replaced."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gatesift import filesystem


class Journal:
    """Stages each change in ``pending`` under its ID. An empty marker file in ``applied`` records its completion."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._pending = f"{folder}/pending"
        self._applied = f"{folder}/applied"

    def apply(
        self, change_id: str, df: DataFrame, write: Callable[[DataFrame], None]
    ) -> None:
        """Stage ``df``, call ``write`` on the staged copy, mark the change as applied and delete the copy."""
        with filesystem.working_folder(self.spark, self._pending, change_id) as folder:
            df.write.parquet(f"{folder}/rows", compression="zstd")
            write(self.spark.read.schema(df.schema).parquet(f"{folder}/rows"))
            self.close(change_id)

    def close(self, change_id: str) -> None:
        filesystem.touch(self.spark, f"{self._applied}/{change_id}")

    def is_closed(self, change_id: str) -> bool:
        return filesystem.exists(self.spark, f"{self._applied}/{change_id}")

    def unfinished(self) -> dict[str, str]:
        """Return the paths of changes that were fully staged but not fully applied, keyed by change ID."""
        staged_paths = {}
        for name in filesystem.list_child_names(self.spark, self._pending):
            change_id = name.rpartition(".")[0]
            path = f"{self._pending}/{name}/rows"
            if filesystem.exists(self.spark, f"{path}/_SUCCESS") and not self.is_closed(
                change_id
            ):
                staged_paths[change_id] = path
        return staged_paths
