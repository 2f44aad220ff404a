"""Read a landing folder as a stream, or replay a stored table through a landing folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starsift.session import ROCKSDB_STATE_STORE_SETTINGS, defaulting_to, is_local_mode
from starsift.sources.filesystem import Location
from starsift.sources.scratch import create_scratch_folder

_SPARK_DEFAULT_PARTITIONS = 200


def read_landing(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files that arrive anywhere below ``folder``."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(str(folder))
    )


def run_available_now(spark: SparkSession, writers: Iterable[DataStreamWriter]) -> None:
    """Resume a job's queries from their checkpoints, process all available data, and stop."""
    # State partitions are never coalesced, and each costs a commit per batch, even when empty.
    cores = spark.sparkContext.defaultParallelism
    partitions = (
        cores if is_local_mode(spark) else max(cores, _SPARK_DEFAULT_PARTITIONS)
    )
    settings = {
        **ROCKSDB_STATE_STORE_SETTINGS,
        "spark.sql.shuffle.partitions": str(partitions),
    }
    for writer in writers:
        with defaulting_to(spark, settings):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()


def replay(
    df: DataFrame,
    order_col: str,
    build_writers: Callable[[DataFrame], list[DataStreamWriter]],
    num_deliveries: int = 3,
) -> None:
    """Replay all of ``df`` through a streaming job, simulating incremental arrival.

    Rows are split into ``num_deliveries`` consecutive ranges of the numeric column ``order_col``.
    The ranges land one at a time, and the job resumes from its checkpoint for each.
    """
    spark = df.sparkSession
    quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    bounds = df.agg(percentile_approx(order_col, quantiles)).first()[0] or []
    delivery = sum(
        ((col(order_col) > bound).cast("int") for bound in bounds[:-1]), lit(0)
    )

    folder = create_scratch_folder(spark, "replay")
    df.withColumn("delivery", delivery).write.parquet(
        f"{folder}/due", partitionBy="delivery"
    )
    Location(spark, f"{folder}/landed").make_folder()
    writers = build_writers(read_landing(spark, f"{folder}/landed", df.schema))
    for index in range(num_deliveries):
        pending = Location(spark, f"{folder}/due/delivery={index}")
        if pending.exists():
            pending.move_to(Location(spark, f"{folder}/landed/{index}"))
            run_available_now(spark, writers)
