"""Daily post features kept current while archive files arrive.

Each batch stores its English posts' features, partitioned by the day of
their own creation time, and quarantines its corrupt lines.  The days a
batch touched are then recomputed from everything stored for those days
and overwritten in the daily table, so a late-filed post updates its own
day and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import posts as ps
from tessera.sources.archive import parse_posts, visible_lines
from tessera.sources.tables import SCHEMAS
from tessera.streaming.common import file_stream, read_log, run_until_caught_up, write_batch

DAILY_COLUMNS = ["date", "n_tweets", *ps.COUNT_FEATURES]
# Up to this many touched days are listed in the filter, which then reads their folders alone.
LISTED_DAYS = 100_000


def absorb_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Quarantine a batch's corrupt lines, store its post features and rebuild the days it touched.

    The batch feeds three writes, so it is persisted for the duration of the
    call instead of being read from its files three times.
    """
    batch.persist()
    try:
        _absorb(batch, batch_id, state_dir)
    finally:
        batch.unpersist()


def _absorb(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    spark = batch.sparkSession
    lines = visible_lines(batch)
    corrupt = parse_posts(lines).where(F.col("corrupt_record").isNotNull())
    write_batch(corrupt.select("line_id", "file_path", "line_no", "corrupt_record"),
                f"{state_dir}/quarantine", batch_id)
    features = (ps.post_features(ps.filter_posts(lines)).where(F.col("date").isNotNull())
                .select("date", "status_id", *ps.COUNT_FEATURES))
    (features.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date", "batch_id").parquet(f"{state_dir}/posts"))
    touched = features.select("date").distinct()
    days = [r[0] for r in touched.limit(LISTED_DAYS + 1).collect()]
    if not days:
        return
    stored = spark.read.parquet(f"{state_dir}/posts").withColumn("date", F.col("date").cast("date"))
    stored = stored.where(F.col("date").isin(days)) if len(days) <= LISTED_DAYS else stored.join(touched, "date", "left_semi")
    daily = ps.daily_post_features(stored)
    (daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(f"{state_dir}/daily"))


def stored_daily(spark: SparkSession, state_dir: str) -> DataFrame:
    """The daily table as it stands; empty while no English post has arrived."""
    daily = read_log(spark, f"{state_dir}/daily", ", ".join(f"{c} {'date' if c == 'date' else 'bigint'}" for c in DAILY_COLUMNS))
    return daily.withColumn("date", F.col("date").cast("date")).select(*DAILY_COLUMNS)


def post_features_stream(spark: SparkSession, source_dir: str, state_dir: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Fold every new archive file under ``source_dir`` into the daily features; return them."""
    stream = file_stream(spark, source_dir, SCHEMAS["post_lines"], files_per_batch)
    run_until_caught_up(stream, state_dir, lambda b, i: absorb_batch(b, i, state_dir))
    return stored_daily(spark, state_dir)
