"""Fault injection helpers that simulate node loss during a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from gatesift.sources.stores import FolderTable

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopped_during_write(number: int = 1, garble: bool = True) -> Iterator[None]:
    """Fail the enclosed job on its ``number``-th table write.

    With ``garble``, that write first overwrites a partition with a single row to simulate a partial write.
    Otherwise the write completes, and the job fails before it can record the completion.
    """
    original_write = FolderTable._write
    call_counter = count(1)

    def failing_write(table, df, *args, **options):
        should_fail = next(call_counter) == number
        original_write(
            table, df.limit(1) if should_fail and garble else df, *args, **options
        )
        if should_fail:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(FolderTable, "_write", failing_write)
        yield


def lose_shuffle_output(spark: SparkSession) -> None:
    """Simulate executor loss by deleting all shuffle output and notifying the scheduler.

    If the scheduler detected the loss through a fetch failure instead, it would permanently remove the local session's
    only block manager, and every later task result larger than 1 MB would be lost.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for shuffle_id in (
        spark_env.mapOutputTracker().shuffleStatuses().keys().mkString(" ").split()
    ):
        spark_env.shuffleManager().unregisterShuffle(int(shuffle_id))
        spark_env.mapOutputTracker().unregisterAllMapAndMergeOutput(int(shuffle_id))
