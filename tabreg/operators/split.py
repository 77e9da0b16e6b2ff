"""Train / hold-out / validation splits and sampling.

The default split buckets a hash of the normalised key, so each row's side is a
pure function of its key: the split is the same under any partitioning, needs no
shuffle, and rows sharing a key always land on the same side.  The random split
of MLlib (``randomSplit``) is kept for comparison with seeded random evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.functions.numeric import hash_bucket
from tabreg.spec import (
    FIT_PERCENT,
    HOLDOUT_PERCENT,
    HOLDOUT_SEED,
    POSTINGS,
    VALIDATION_SEED,
    TableSpec,
)

TRAINING = "training"
HOLDOUT = "holdout"
FIT = "fit"
VALIDATION = "validation"


def hash_split(
    df: DataFrame,
    spec: TableSpec = POSTINGS,
    holdout_seed: int = HOLDOUT_SEED,
    holdout_percent: int = HOLDOUT_PERCENT,
    validation_seed: int = VALIDATION_SEED,
    fit_percent: int = FIT_PERCENT,
) -> DataFrame:
    """Add ``side`` (training / holdout) and ``fit_side`` (fit / validation / null).

    side is 'training' when bucket(holdout_seed) < 100 - holdout_percent;
    within training, fit_side is 'fit' when bucket(validation_seed) < fit_percent.
    """
    training = hash_bucket(spec.key, holdout_seed) < (100 - holdout_percent)
    fit = hash_bucket(spec.key, validation_seed) < fit_percent
    side = F.when(training, F.lit(TRAINING)).otherwise(F.lit(HOLDOUT))
    fit_side = F.when(training, F.when(fit, F.lit(FIT)).otherwise(F.lit(VALIDATION)))
    return df.withColumns({"side": side, "fit_side": fit_side})


def random_split(df: DataFrame, weights: tuple[float, float] = (0.9, 0.1), seed: int = HOLDOUT_SEED) -> DataFrame:
    """Seeded random split, labelled with ``side``: each row independently lands on one side.

    One pass draws a seeded uniform number per row, so every row appears exactly
    once (``DataFrame.randomSplit`` recomputes its input once per side and needs
    it cached to stay disjoint).  As with MLlib's split, membership depends on
    the input's partitioning.
    """
    training_share = weights[0] / (weights[0] + weights[1])
    side = F.when(F.rand(seed) < F.lit(training_share), F.lit(TRAINING)).otherwise(F.lit(HOLDOUT))
    return df.withColumn("side", side)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (no replacement)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
