"""Data-quality reports on postings and labels.

Each report aggregates per key or per value before it joins or shuffles, so the
shuffles carry distinct keys with counts rather than raw rows, and a hot key or
value costs one partially aggregated row per task instead of a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.functions.text import normalize
from tabreg.operators.prepare import complete_rows, positive_labels, required_present
from tabreg.spec import POSTINGS, TableSpec


def stack_columns(df: DataFrame, columns: tuple[str, ...], extra: tuple[str, ...] = ()) -> DataFrame:
    """Turn the given columns into (column, value) rows, keeping ``extra`` columns alongside."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
    )
    return df.select(*extra, pairs.alias("pair")).select(*extra, "pair.column", "pair.value")


def repeated_keys(df: DataFrame, table_name: str, key: str = "jobId") -> DataFrame:
    """Keys occurring in two or more rows: how many rows and how many different whole rows.

    Two-level aggregation: distinct whole rows with their counts first, then per
    key; null keys are ignored.
    """
    per_row = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy(key).agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )
    return per_key.where(F.col("rows") >= 2).select(
        F.lit(table_name).alias("table_name"), F.col(key).alias("jobId"), "rows", "distinct_rows"
    )


def join_loss(postings: DataFrame, salaries: DataFrame, spec: TableSpec = POSTINGS) -> DataFrame:
    """Where labelled rows are lost between reading and the training table, as (reason, rows).

    Both sides are counted per key first; one full outer join of the two key
    counts then gives every join statistic (matched, unmatched, m x n products).
    """
    key = spec.key
    complete = complete_rows(postings, spec)
    positive = positive_labels(salaries, spec.raw_label)
    post_keys = complete.groupBy(key).agg(F.count(F.lit(1)).alias("n_post"))
    label_keys = positive.groupBy(key).agg(F.count(F.lit(1)).alias("n_label"))
    # A null key never matches, so the null-key label group stays unmatched.
    joined = post_keys.join(label_keys, on=key, how="full_outer")
    matched = joined.agg(
        F.coalesce(F.sum(F.when(F.col("n_label").isNull(), F.col("n_post"))), F.lit(0)).alias("post_unmatched"),
        F.coalesce(F.sum(F.when(F.col("n_post").isNull(), F.col("n_label"))), F.lit(0)).alias("label_unmatched"),
        F.coalesce(F.sum(F.col("n_post") * F.col("n_label")), F.lit(0)).alias("pairs"),
        F.coalesce(F.sum(F.when(F.col("n_label").isNotNull(), F.col("n_post"))), F.lit(0)).alias("post_matched"),
    )
    post_totals = postings.agg(
        F.count(F.lit(1)).alias("read"),
        F.count(F.when(required_present(spec), 1)).alias("complete"),
    )
    label_totals = salaries.agg(
        F.count(F.lit(1)).alias("read"),
        F.count(F.when(F.col(spec.raw_label) > 0, 1)).alias("positive"),
    )
    rows = [
        post_totals.select(F.lit("posting_incomplete").alias("reason"), (F.col("read") - F.col("complete")).alias("rows")),
        label_totals.select(F.lit("label_not_positive").alias("reason"), (F.col("read") - F.col("positive")).alias("rows")),
        matched.select(F.lit("posting_without_label").alias("reason"), F.col("post_unmatched").alias("rows")),
        matched.select(F.lit("label_without_posting").alias("reason"), F.col("label_unmatched").alias("rows")),
        matched.select(
            F.lit("extra_from_duplicates").alias("reason"), (F.col("pairs") - F.col("post_matched")).alias("rows")
        ),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("reason", F.col("rows").cast("bigint"))


def key_case_mismatches(postings: DataFrame, salaries: DataFrame, spec: TableSpec = POSTINGS) -> DataFrame:
    """(posting key, label key) pairs that differ as given but agree after normalisation.

    These pairs are lost because the label join runs before clean-up.  Both sides
    are reduced to distinct (key, salary) counts, joined on the normalised key,
    and each surviving pair is repeated as often as its rows multiply.
    """
    key = spec.key
    posts = (
        complete_rows(postings, spec)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_post"))
        .select(F.col(key).alias("posting_jobId"), "n_post", normalize(key).alias("normalized_jobId"))
    )
    labels = (
        positive_labels(salaries, spec.raw_label)
        .where(F.col(key).isNotNull())
        .groupBy(key, spec.raw_label)
        .agg(F.count(F.lit(1)).alias("n_label"))
        .select(
            F.col(key).alias("label_jobId"),
            F.col(spec.raw_label).alias("salary"),
            "n_label",
            normalize(key).alias("normalized_jobId"),
        )
    )
    pairs = posts.join(labels, on="normalized_jobId", how="inner").where(
        F.col("posting_jobId") != F.col("label_jobId")
    )
    repeat = F.explode(F.sequence(F.lit(1), F.col("n_post") * F.col("n_label")))
    return pairs.select("posting_jobId", "label_jobId", "normalized_jobId", "salary", repeat.alias("_copy")).drop(
        "_copy"
    )


def category_value_variants(labelled: DataFrame, open_: DataFrame, spec: TableSpec = POSTINGS) -> DataFrame:
    """Every raw spelling of each category, its normalised value and how many rows carry it on each side."""
    sides = stack_columns(labelled.withColumn("_side", F.lit(0)), spec.categorical, ("_side",)).unionByName(
        stack_columns(open_.withColumn("_side", F.lit(1)), spec.categorical, ("_side",))
    )
    counts = (
        sides.where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(
            F.count(F.when(F.col("_side") == 0, 1)).cast("bigint").alias("labelled_rows"),
            F.count(F.when(F.col("_side") == 1, 1)).cast("bigint").alias("open_rows"),
        )
    )
    return counts.select(
        "column",
        F.col("value").alias("raw_value"),
        normalize("value").alias("normalized_value"),
        "labelled_rows",
        "open_rows",
    )


def unseen_categories(scoring: DataFrame, vocabulary: DataFrame, spec: TableSpec = POSTINGS) -> DataFrame:
    """Category values of the postings to price that are missing from a vocabulary table.

    One row per (column, normalised value) absent from the vocabulary with the
    number of rows carrying it (null counts as a value here); ``raw_rows`` is,
    per column, how many rows are unknown when values are looked up as given.
    The rows are first reduced to distinct raw values with counts, so the joins
    with the (bounded) vocabulary only see distinct values.
    """
    raw_counts = (
        stack_columns(scoring, spec.categorical)
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("norm", normalize("value"))
    )
    raw_known = vocabulary.select(
        F.col("column").alias("_raw_column"), F.col("value").alias("_raw_value"), F.lit(True).alias("raw_hit")
    )
    norm_known = vocabulary.select(
        F.col("column").alias("_norm_column"), F.col("value").alias("_norm_value"), F.lit(True).alias("norm_hit")
    )
    both = (
        raw_counts.join(
            raw_known,
            (F.col("column") == F.col("_raw_column")) & (F.col("value") == F.col("_raw_value")),
            "left",
        )
        .join(
            norm_known,
            (F.col("column") == F.col("_norm_column")) & (F.col("norm") == F.col("_norm_value")),
            "left",
        )
        .select("column", "n", "norm", "raw_hit", "norm_hit")
    )
    raw_missing = both.groupBy("column").agg(
        F.coalesce(F.sum(F.when(F.col("raw_hit").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("raw_rows")
    )
    unseen = (
        both.where(F.col("norm_hit").isNull())
        .groupBy("column", F.col("norm").alias("value"))
        .agg(F.sum("n").cast("bigint").alias("rows"))
    )
    return unseen.join(raw_missing, on="column", how="left").select("column", "value", "rows", "raw_rows")


def vocabulary_coverage(scoring: DataFrame, vocabulary: DataFrame, spec: TableSpec = POSTINGS) -> DataFrame:
    """Per category column: how many rows to price have a known value, looked up as given and normalised.

    One row per column: rows, known_as_given, known_normalized and their
    shares.  Distinct raw values are counted first, so the joins with the
    vocabulary table see distinct values only.
    """
    raw_counts = (
        stack_columns(scoring, spec.categorical)
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("norm", normalize("value"))
    )
    raw_known = vocabulary.select(
        F.col("column").alias("_raw_column"), F.col("value").alias("_raw_value"), F.lit(True).alias("raw_hit")
    )
    norm_known = vocabulary.select(
        F.col("column").alias("_norm_column"), F.col("value").alias("_norm_value"), F.lit(True).alias("norm_hit")
    )
    both = raw_counts.join(
        raw_known, (F.col("column") == F.col("_raw_column")) & (F.col("value") == F.col("_raw_value")), "left"
    ).join(norm_known, (F.col("column") == F.col("_norm_column")) & (F.col("norm") == F.col("_norm_value")), "left")
    totals = both.groupBy("column").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("raw_hit"), F.col("n"))), F.lit(0)).cast("bigint").alias("known_as_given"),
        F.coalesce(F.sum(F.when(F.col("norm_hit"), F.col("n"))), F.lit(0)).cast("bigint").alias("known_normalized"),
    )
    return totals.withColumns(
        {
            "share_as_given": F.col("known_as_given") / F.col("rows"),
            "share_normalized": F.col("known_normalized") / F.col("rows"),
        }
    )


# Labels at least this many times above, or this many times below, their
# segment's median salary are reported as suspicious.
OUTLIER_FACTOR = 5.0


def label_outliers(
    training: DataFrame,
    segment: tuple[str, ...] = ("jobType", "degree"),
    factor: float = OUTLIER_FACTOR,
    label: str = "label",
    key: str = "jobId",
) -> DataFrame:
    """Training rows whose label is far from the median label of their segment.

    The median per segment is an approximate percentile, an aggregation that
    combines partial sketches before its shuffle, so a hot segment costs one
    sketch per task.  The per-segment table is small (one row per segment) and
    is joined back to the rows.  Nothing is removed: this only reports.
    """
    medians = training.groupBy(*segment).agg(
        F.percentile_approx(F.col(label), 0.5, 10_000).alias("segment_median"),
        F.count(F.lit(1)).alias("segment_rows"),
    )
    scored = training.select(key, *segment, label).join(medians, on=list(segment), how="inner")
    ratio = F.try_divide(F.col(label), F.col("segment_median"))
    flagged = scored.withColumn("ratio", ratio).where(
        (F.col("ratio") >= F.lit(factor)) | (F.col("ratio") <= F.lit(1.0 / factor))
    )
    return flagged.select(key, *segment, label, "segment_median", "segment_rows", "ratio")
