"""Column roles and declared schemas of the salary workflow.

A :class:`TableSpec` names the key, the required fields, the categorical and
numeric features and the label of a regression table.  Every operator takes its
column names from a spec, so the same code serves any table of that shape; the
salary workflow is the instance :data:`POSTINGS`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    key: str
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    required: tuple[str, ...]
    label: str
    raw_label: str

    @property
    def strings(self) -> tuple[str, ...]:
        """The key followed by the categorical columns: the text columns of a row."""
        return (self.key, *self.categorical)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.strings, *self.numeric)

    @property
    def features(self) -> tuple[str, ...]:
        """Feature names in model order: one code per category, then the numbers."""
        return (*(encoded_name(c) for c in self.categorical), *self.numeric)


def encoded_name(column: str) -> str:
    """Name of the column holding the vocabulary rank of ``column``."""
    return f"{column}Vec"


# Required fields of a posting: the key and four categories; companyId may be null.
POSTINGS = TableSpec(
    key="jobId",
    categorical=("companyId", "jobType", "degree", "major", "industry"),
    numeric=("yearsExperience", "milesFromMetropolis"),
    required=("jobId", "jobType", "degree", "major", "industry"),
    label="label",
    raw_label="salary",
)

# Name of the key column in exported predictions.
EXPORT_KEY = "JobId"

POSTING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in POSTINGS.strings]
    + [T.StructField(c, T.IntegerType()) for c in POSTINGS.numeric]
)

SALARY_SCHEMA = T.StructType(
    [T.StructField("jobId", T.StringType()), T.StructField("salary", T.LongType())]
)

GRID_SCHEMA = T.StructType(
    [
        T.StructField("candidate_id", T.IntegerType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("fit_intercept", T.BooleanType()),
        T.StructField("elastic_net_param", T.DoubleType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# The 20 settings the salary model is tuned over, in candidate order:
# reg_param 0.1 then 0.01; intercept true then false; elastic_net_param 0 to 1.
DEFAULT_GRID = tuple(
    (i + 1, reg, intercept, alpha)
    for i, (reg, intercept, alpha) in enumerate(
        (reg, intercept, alpha)
        for reg in (0.1, 0.01)
        for intercept in (True, False)
        for alpha in (0.0, 0.25, 0.5, 0.75, 1.0)
    )
)

# Seeds of the key-hash splits: hold-out, then fit/validation inside training.
HOLDOUT_SEED = 1990
VALIDATION_SEED = 1991
HOLDOUT_PERCENT = 10
FIT_PERCENT = 75
