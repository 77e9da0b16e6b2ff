"""Continuous loading (and optional pricing) of drop files as their lines land.

The source is a stream of feed lines (``line_id, file_name, line_no, line,
landed_at``) in arrival order.  Each micro-batch is handled by ``foreachBatch``:

1. Files first seen in this batch are recorded in a ``deliveries`` table with
   their first landing time and header.  A file's later deliveries, in this or
   any later batch, even after a restart, do not match that landing time and
   are skipped.
2. The batch's data lines of first deliveries are parsed against the recorded
   headers (the same expressions as the batch loader).
3. Typed postings, typed salaries, quarantined lines and, when a model is given,
   predictions for open postings are written under ``batch_id=<n>`` folders.

Every write of batch n replaces exactly the folder of batch n, and step 1 only
reads deliveries of earlier batches, so a batch replayed after a failure
rewrites the same rows: with the checkpoint's offsets this gives exactly-once
results across stops and restarts.  There is no lateness cutoff: a file is
taken whenever it lands.  Per-batch state is one small row per file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabreg.functions.numeric import truncate_to_int
from tabreg.operators.tuning import SalaryModel
from tabreg.sources import feed
from tabreg.spec import EXPORT_KEY, FEED_SCHEMA

DELIVERY_COLUMNS = ("file_name", "kind", "drop_date", "first_landed_at", "has_bom", "columns")
DELIVERY_SCHEMA = (
    "file_name string, kind string, drop_date date, first_landed_at timestamp, has_bom boolean, columns array<string>"
)
TABLES = ("postings", "salaries", "bad_lines", "predictions")


@dataclass
class FeedStreamLoader:
    """Loads a stream of feed lines into typed tables under ``output_dir``.

    With ``model`` set, open postings (``test_features`` drops) are also priced
    with categories normalised, into the ``predictions`` table.
    """

    spark: SparkSession
    output_dir: str
    model: SalaryModel | None = None

    def path(self, table: str) -> str:
        return f"{self.output_dir}/{table}"

    def _batch_path(self, table: str, batch_id: int) -> str:
        return f"{self.path(table)}/batch_id={batch_id}"

    def _earlier_deliveries(self, batch_id: int) -> DataFrame:
        root = self.path("deliveries")
        try:
            known = self.spark.read.schema(DELIVERY_SCHEMA + ", batch_id bigint").parquet(root)
        except Exception as error:  # no batch has recorded deliveries yet
            if "PATH_NOT_FOUND" not in str(error) and "does not exist" not in str(error):
                raise
            # An empty range is known to be small, so joins with it move no lines.
            return self.spark.range(0).select(F.from_json(F.lit("{}"), DELIVERY_SCHEMA).alias("none")).select("none.*")
        return known.where(F.col("batch_id") < batch_id).drop("batch_id")

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        lines = lines.select(*[f.name for f in FEED_SCHEMA.fields])
        known = self._earlier_deliveries(batch_id)
        seen_here = feed.deliveries(lines).select("file_name", "first_landed_at")
        new_files = seen_here.join(known.select("file_name"), on="file_name", how="left_anti")
        new_headers = feed.headers(lines, new_files.select(
            "file_name",
            feed.file_kind(F.col("file_name")).alias("kind"),
            feed.drop_date(F.col("file_name")).alias("drop_date"),
            "first_landed_at",
        ))
        new_headers.select(*DELIVERY_COLUMNS).write.mode("overwrite").parquet(
            self._batch_path("deliveries", batch_id)
        )
        recorded = self.spark.read.schema(DELIVERY_SCHEMA).parquet(self._batch_path("deliveries", batch_id))
        all_headers = known.unionByName(recorded)
        parsed = feed.parse_lines(lines, all_headers).persist()
        try:
            postings, salaries, bad = feed.split_parsed(parsed)
            outputs = {"postings": postings, "salaries": salaries, "bad_lines": bad}
            if self.model is not None:
                outputs["predictions"] = self.price(postings)
            for table, df in outputs.items():
                df.write.mode("overwrite").parquet(self._batch_path(table, batch_id))
        finally:
            parsed.unpersist()

    def price(self, postings: DataFrame) -> DataFrame:
        """(line_id, JobId, salary) for the open postings among typed rows."""
        open_rows = postings.where(F.col("kind") == "test_features")
        scored = self.model.score(open_rows, normalize_categories=True)
        return scored.select("line_id", F.col("jobId").alias(EXPORT_KEY), truncate_to_int("prediction").alias("salary"))

    def start(self, source: DataFrame, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
        """Start the stream; progress is kept in ``checkpoint_dir`` so a restart resumes where it stopped."""
        writer = source.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def table(self, name: str) -> DataFrame:
        """A loaded table across all batches so far."""
        return self.spark.read.parquet(self.path(name)).drop("batch_id")


def feed_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Stream of feed lines from Parquet files arriving in ``landing_dir``, oldest files first.

    With ``files_per_batch`` None a batch takes all files that have landed, so that many tasks share it.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
