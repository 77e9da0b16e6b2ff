"""Live accuracy of a deployed model: predictions compared with true salaries as these land.

Postings and their salaries arrive in either order and can be corrected later, so a
posting's part in the figures may change at any time.  Each micro-batch looks only at
the keys it touches: it takes back what they counted for before the batch and adds what
they count for now.  These changes are written under the batch's own folder, which a
replay replaces, so stops, restarts and repeat deliveries leave the figures right.

A posting's prediction depends on that version of it alone, so it is made once, when the
version lands.  Later batches look up predictions, not the texts of earlier postings.

The figures are the sums of all changes: one small row per drop date and batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.operators.prepare import KEY_HASH, normalize_strings, widen, with_key_hash
from tabreg.operators.tuning import SalaryModel
from tabreg.spec import POSTINGS
from tabreg.streaming.feed_stream import FeedStreamLoader

CHANGES = "accuracy_changes"
PRICED = "priced_versions"
_SUMS = ("rows", "labels", "predictions", "squares")


@dataclass
class AccuracyMonitor(FeedStreamLoader):
    """Loads a stream of feed lines and keeps the accuracy of the ``deployed`` model per drop date."""

    deployed: SalaryModel | None = None

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        super().process_batch(lines, batch_id)
        self.priced_versions(batch_id).write.mode("overwrite").parquet(self._batch_path(PRICED, batch_id))
        self.changes(batch_id).write.mode("overwrite").parquet(self._batch_path(CHANGES, batch_id))

    def priced_versions(self, batch_id: int) -> DataFrame:
        """``(jobId, drop_date, line_id, prediction)`` of the labelled-side postings that landed in the batch; the key as given."""
        rows = self.spark.read.parquet(self._batch_path("postings", batch_id)).where(F.col("kind") == "train_features")
        rows = normalize_strings(widen(rows, POSTINGS.numeric), POSTINGS.categorical)
        return self.deployed.score(rows, normalize_categories=False).select(POSTINGS.key, "drop_date", "line_id", "prediction")

    def _versions(self, batch_id: int) -> DataFrame:
        """``(jobId, batch_id, posting, salary)`` and the key's hash: all versions so far of the keys that the batch touches, one of the two set."""
        read = lambda table: self.spark.read.parquet(self.path(table)).where(F.col("batch_id") <= batch_id)
        version = lambda value: F.struct("drop_date", "line_id", value)
        postings = read(PRICED).select(POSTINGS.key, "batch_id", version("prediction").alias("posting"))
        salaries = read("salaries").select(POSTINGS.key, "batch_id", version("salary").alias("salary"))
        touched = [self.spark.read.parquet(self._batch_path(table, batch_id)).select(POSTINGS.key) for table in (PRICED, "salaries")]
        versions = postings.unionByName(salaries, allowMissingColumns=True)
        touched = with_key_hash(touched[0].unionByName(touched[1]), POSTINGS.key)
        return with_key_hash(versions, POSTINGS.key).join(touched, [KEY_HASH, POSTINGS.key], "left_semi")

    def changes(self, batch_id: int) -> DataFrame:
        """``(drop_date, rows, labels, predictions, squares)``: by how much the batch changes the sums of each drop date."""
        before = lambda column: F.max(F.when(F.col("batch_id") < batch_id, F.col(column))).alias(column)
        latest = self._versions(batch_id).groupBy(KEY_HASH, POSTINGS.key).agg(
            F.struct(F.lit(-1).alias("sign"), before("posting"), before("salary")).alias("before"),
            F.struct(F.lit(1).alias("sign"), F.max("posting").alias("posting"), F.max("salary").alias("salary")).alias("after"),
        )
        pairs = latest.select(F.explode(F.array("before", "after")).alias("pair")).select("pair.*")
        pairs = pairs.where(F.col("posting").isNotNull() & (F.col("salary.salary") > 0))
        label, prediction, sign = F.col("salary.salary").cast("double"), F.col("posting.prediction"), F.col("sign")
        parts = (F.lit(1), label, prediction, F.pow(prediction - label, 2))
        return pairs.groupBy("posting.drop_date").agg(*[F.sum(sign * p).alias(name) for name, p in zip(_SUMS, parts, strict=True)])

    def accuracy(self) -> DataFrame:
        """``(drop_date, rows, mean_label, mean_prediction, rmse)`` over all batches so far; drop dates without rows are left out."""
        total = self.table(CHANGES).groupBy("drop_date").agg(*[F.sum(s).alias(s) for s in _SUMS]).where("rows > 0")
        mean = lambda column: F.col(column) / F.col("rows")
        # Sums that were taken back can leave a trace below zero.
        error = F.sqrt(F.greatest(mean("squares"), F.lit(0.0)))
        return total.select("drop_date", "rows", mean("labels").alias("mean_label"), mean("predictions").alias("mean_prediction"), error.alias("rmse"))
