"""Raw CSV drop files, stored one physical line per row, parsed into typed rows.

A feed table has ``line_id, file_name, line_no, line, landed_at``; file names are
``<kind>_<YYYY-MM-DD>_<shard>.csv``.  Parsing is all built-in SQL expressions:

* a file counts only in its first delivery (earliest ``landed_at``); later
  identical deliveries are ignored;
* line 1 is the header (one leading U+FEFF and one trailing CR removed), and
  data columns bind to it by name, so files that list columns in another order
  load correctly;
* data lines lose one trailing CR; empty lines are skipped; fields split at
  commas outside double quotes; quotes are removed and a doubled quote is one
  quote; an empty field is null; nothing is trimmed;
* a line is good when its quotes balance, it has as many fields as the header,
  its numbers are an optional '-' and digits within range, and its required
  fields are present.  Other lines are set aside with the first reason that
  applies: ``bad_quotes``, ``field_count``, ``bad_number``, ``missing_required``.

Only one small table (one row per file: first delivery and header) is joined to
the lines; it is broadcast by adaptive execution when small and shuffled
otherwise, and a file holding a large share of all lines costs nothing extra.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.spec import POSTINGS

FEATURE_KINDS = ("train_features", "test_features")
SALARY_KIND = "train_salaries"

# Columns each kind of file must carry, in declared order.
KIND_COLUMNS = {
    "train_features": POSTINGS.columns,
    "test_features": POSTINGS.columns,
    "train_salaries": ("jobId", "salary"),
}

# Required (non-empty) fields per kind.
FEATURE_REQUIRED = POSTINGS.required
SALARY_REQUIRED = ("jobId",)

_NAME_PATTERN = r"^(train_features|train_salaries|test_features)_(\d{4}-\d{2}-\d{2})_"
# A comma followed by an even number of double quotes up to the end of the line
# lies outside any quoted section.
# Possessive repetition keeps lines with thousands of quoted parts from exhausting the stack.
_SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
_INTEGER_TEXT = r"^-?[0-9]+\z"
_BOM = "\ufeff"

# Quarantine reasons, in the order they are tested.
BAD_QUOTES = "bad_quotes"
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"
MISSING_REQUIRED = "missing_required"


def file_kind(file_name: Column) -> Column:
    return F.regexp_extract(file_name, _NAME_PATTERN, 1)


def drop_date(file_name: Column) -> Column:
    """The date in a drop file's name; null for a name of another form."""
    return F.try_to_date(F.regexp_extract(file_name, _NAME_PATTERN, 2), "yyyy-MM-dd")


def _strip_final_cr(text: Column) -> Column:
    return F.when(F.endswith(text, F.lit("\r")), F.left(text, F.length(text) - 1)).otherwise(text)


def header_columns(line: Column) -> Column:
    """Header names: one leading byte-order mark and one trailing CR removed, split at commas."""
    return F.split(_strip_final_cr(F.regexp_replace(line, "^" + _BOM, "")), ",", -1)


def split_fields(text: Column) -> Column:
    """Split a data line at commas outside double quotes and unquote every field; an empty field is null."""
    return F.transform(_unquoted_fields(text), _empty_to_null)


def _empty_to_null(field: Column) -> Column:
    return F.when(field != F.lit(""), field)


def _unquoted_fields(text: Column) -> Column:
    """The unquoted fields of a data line, empty ones as empty strings.

    Lines without a double quote (most of them) take a plain comma split; only
    the others go through the quote-aware pattern and unquoting.
    """

    def unquote(f: Column) -> Column:
        # The enclosing pair goes first; of what is left, a doubled quote is one and a single one none.
        inner = F.when(f.rlike(r'(?s)^".*"\z'), F.substring(f, F.lit(2), F.length(f) - 2)).otherwise(f)
        return F.regexp_replace(inner, '"("?)', "$1")

    plain = F.split(text, ",", -1)
    quoted = F.transform(F.split(text, _SPLIT_OUTSIDE_QUOTES, -1), unquote)
    return F.when(F.instr(text, '"') == 0, plain).otherwise(quoted)


def _quotes_balanced(text: Column) -> Column:
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    return quotes % 2 == 0


FIELD_NAMES = (*POSTINGS.columns, "salary")


def _position(name: str) -> str:
    return f"_pos_{name}"


def _integer(text: Column, type_name: str) -> Column:
    value = text.try_cast(type_name)
    # A number in its usual form needs no pattern.
    return F.when((value.cast("string") == text) | text.rlike(_INTEGER_TEXT), value)


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per file: kind, drop date, number of deliveries and the first landing time."""
    return lines.groupBy("file_name").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.count_distinct("landed_at").cast("int").alias("deliveries"),
    ).select(
        "file_name",
        file_kind(F.col("file_name")).alias("kind"),
        drop_date(F.col("file_name")).alias("drop_date"),
        "deliveries",
        "first_landed_at",
    )


def headers(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Header of each file's first delivery: raw line, byte-order-mark flag and column names."""
    files = deliveries(lines) if files is None else files
    first = files.select("file_name", "kind", "drop_date", "first_landed_at")
    header_lines = lines.where(F.col("line_no") == 1).select("file_name", "landed_at", "line")
    joined = header_lines.join(first, on="file_name").where(F.col("landed_at") == F.col("first_landed_at"))
    return joined.select(
        "file_name",
        "kind",
        "drop_date",
        "first_landed_at",
        F.startswith(F.col("line"), F.lit(_BOM)).alias("has_bom"),
        header_columns(F.col("line")).alias("columns"),
    )


def header_check(lines: DataFrame) -> DataFrame:
    """Each file's header against the names its kind must carry (any order, and declared order)."""
    expected = F.create_map(
        *[x for kind, cols in KIND_COLUMNS.items() for x in (F.lit(kind), F.array(*[F.lit(c) for c in cols]))]
    )
    h = headers(lines).withColumn("_expected", F.element_at(expected, F.col("kind")))
    return h.select(
        "file_name",
        "kind",
        "has_bom",
        "columns",
        F.coalesce(F.array_sort("columns") == F.array_sort("_expected"), F.lit(False)).alias("same_names"),
        F.coalesce(F.col("columns") == F.col("_expected"), F.lit(False)).alias("declared_order"),
    )


def parse_lines(lines: DataFrame, header_table: DataFrame) -> DataFrame:
    """Parse the data lines of first deliveries against their file's header.

    One row per non-empty data line: the line's identity, kind, drop date, the
    posting fields and the salary (typed, null where the line is bad or the
    kind does not carry them) and ``reason`` (null for good lines).

    Column positions are looked up once per file on the small header table.
    The work per line is staged (fields, then named values, then numbers, then
    the reason) so that each expensive expression is computed once per line.
    """
    h = header_table.select(
        "file_name",
        "kind",
        "drop_date",
        "first_landed_at",
        F.size("columns").alias("_width"),
        *[F.array_position("columns", F.lit(n)).cast("int").alias(_position(n)) for n in FIELD_NAMES],
    )
    # Per-line work happens before the join, so filters pushed into the join
    # condition later only reference its results.
    text = lines.where(F.col("line_no") > 1).withColumn("_text", _strip_final_cr(F.col("line")))
    text = text.where(F.col("_text") != "").withColumns(
        {"_fields": _unquoted_fields(F.col("_text")), "_quotes_ok": _quotes_balanced(F.col("_text"))}
    )
    data = text.drop("_text").join(h, on="file_name")
    data = data.where(F.col("landed_at") == F.col("first_landed_at"))
    data = data.withColumns(
        {
            f"_v_{n}": F.when(F.col(_position(n)) > 0, _empty_to_null(F.try_element_at(F.col("_fields"), F.col(_position(n)))))
            for n in FIELD_NAMES
        }
    )
    data = data.withColumns(
        {
            "_years": _integer(F.col("_v_yearsExperience"), "int"),
            "_miles": _integer(F.col("_v_milesFromMetropolis"), "int"),
            "_salary": _integer(F.col("_v_salary"), "bigint"),
            "_is_salary": F.col("kind") == SALARY_KIND,
        }
    )
    is_salary = F.col("_is_salary")
    numbers_ok = F.when(is_salary, F.col("_salary").isNotNull()).otherwise(
        F.col("_years").isNotNull() & F.col("_miles").isNotNull()
    )
    feature_required = F.lit(True)
    for c in FEATURE_REQUIRED:
        feature_required = feature_required & F.col(f"_v_{c}").isNotNull()
    required_ok = F.when(is_salary, F.col(f"_v_{POSTINGS.key}").isNotNull()).otherwise(feature_required)
    reason = (
        F.when(~F.col("_quotes_ok"), F.lit(BAD_QUOTES))
        .when(F.size("_fields") != F.col("_width"), F.lit(FIELD_COUNT))
        .when(~numbers_ok, F.lit(BAD_NUMBER))
        .when(~required_ok, F.lit(MISSING_REQUIRED))
    )
    data = data.withColumn("reason", reason)
    good = F.col("reason").isNull()
    return data.select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        "kind",
        "drop_date",
        F.when(good, F.col(f"_v_{POSTINGS.key}")).alias(POSTINGS.key),
        *[F.when(good & ~is_salary, F.col(f"_v_{c}")).alias(c) for c in POSTINGS.categorical],
        F.when(good & ~is_salary, F.col("_years")).alias("yearsExperience"),
        F.when(good & ~is_salary, F.col("_miles")).alias("milesFromMetropolis"),
        F.when(good & is_salary, F.col("_salary")).alias("salary"),
        "reason",
    )


@dataclass
class FeedTables:
    """The loaded forms of a feed: typed postings, typed salaries, quarantined lines, file summary.

    ``parsed`` is the one parsed-lines table all four derive from; persist it
    with :meth:`persist` when several of them are computed.
    """

    postings: DataFrame
    salaries: DataFrame
    bad_lines: DataFrame
    files: DataFrame
    parsed: DataFrame | None = None

    def persist(self) -> "FeedTables":
        if self.parsed is not None:
            self.parsed.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def release(self) -> None:
        if self.parsed is not None:
            self.parsed.unpersist()


POSTING_ROW_COLUMNS = ("line_id", "file_name", "kind", "drop_date", *POSTINGS.columns)
SALARY_ROW_COLUMNS = ("line_id", "file_name", "drop_date", "jobId", "salary")
BAD_LINE_COLUMNS = ("line_id", "file_name", "line_no", "line", "reason")


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed postings, typed salaries, bad lines) of parsed lines."""
    good = F.col("reason").isNull()
    postings = parsed.where(good & F.col("kind").isin(*FEATURE_KINDS)).select(*POSTING_ROW_COLUMNS)
    salaries = parsed.where(good & (F.col("kind") == SALARY_KIND)).select(*SALARY_ROW_COLUMNS)
    bad = parsed.where(~good).select(*BAD_LINE_COLUMNS)
    return postings, salaries, bad


def load_feed(lines: DataFrame) -> FeedTables:
    """Parse a feed table into its typed and quarantined forms (lazy)."""
    files = deliveries(lines)
    parsed = parse_lines(lines, headers(lines, files))
    postings, salaries, bad = split_parsed(parsed)
    return FeedTables(
        postings=postings, salaries=salaries, bad_lines=bad, files=file_summary(files, parsed), parsed=parsed
    )


def file_summary(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: deliveries, lateness and how many first-delivery data lines load."""
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("good_lines"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("bad_lines"),
    )
    micros_per_hour = 3_600_000_000.0
    late = (F.unix_micros("first_landed_at") - F.unix_date("drop_date").cast("bigint") * 86_400_000_000) / F.lit(
        micros_per_hour
    )
    return files.join(counts, on="file_name", how="left").select(
        "file_name",
        "kind",
        "drop_date",
        "deliveries",
        "first_landed_at",
        late.alias("hours_late"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("data_lines", "good_lines", "bad_lines")],
    )


def write_feed(tables: FeedTables, out_dir: str) -> FeedTables:
    """Write the typed rows, salaries, bad lines and file summary as Parquet tables (replacing them) and read them back.

    The lines are parsed once for all four tables.
    """
    spark = tables.postings.sparkSession
    paths = {name: f"{out_dir}/{name}" for name in ("postings", "salaries", "bad_lines", "files")}
    tables.persist()
    try:
        for name in paths:
            getattr(tables, name).write.mode("overwrite").parquet(paths[name])
    finally:
        tables.release()
    return FeedTables(**{name: spark.read.parquet(path) for name, path in paths.items()})
