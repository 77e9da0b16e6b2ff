"""CSV sources and sinks with declared schemas.

CSV is read with an explicit schema whose columns are put in the header's order, so a
file whose columns come in another order is still read correctly, failing fast on
malformed rows.  The sink writes values
exactly: no trimming of leading or trailing white space, nulls and empty strings
kept apart, and values with commas, quotes or line breaks quoted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.operators.order import sorted_by

# Options that keep text values exactly as they are: no trimming, quotes doubled
# inside quoted values.  The writer leaves a null field empty and writes an
# empty string as "", so the two stay apart.
_EXACT_TEXT = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On reading, only an unquoted empty field is null: the null marker is a text
# that no written field consists of, and a quoted "" reads as an empty string.
_READ_NULL_MARKER = "\u0000\u0001null"


def write_csv(
    df: DataFrame, path: str, overwrite: bool = False, single_file: bool = True, sort_key: str | None = None
) -> None:
    """Write ``df`` as CSV with a header.

    With ``single_file`` the result is exactly one part file, sorted by ``sort_key`` (if given).  Tasks sort and
    write their own parts, which the file system then joins; where it can't join files, one task writes them all.
    Without it each partition keeps its own part file in the order it has.  An existing output is replaced only
    when ``overwrite`` is set.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    out = sorted_by(df, sort_key) if single_file and sort_key else df
    if not single_file:
        out.write.mode(mode).options(**_EXACT_TEXT).csv(path)
        return
    files = _joining_file_system(df.sparkSession, path)
    if files is None:
        one = df.repartition(1)
        one = one.sortWithinPartitions(sort_key) if sort_key else one
        one.write.mode(mode).options(**_EXACT_TEXT).csv(path)
        return
    file_path = df.sparkSession._jvm.org.apache.hadoop.fs.Path
    if not overwrite and files.exists(file_path(path)):
        raise FileExistsError(f"{path} exists")
    header = df.sparkSession.createDataFrame([], df.schema).coalesce(1)
    parts = f"{path.rstrip('/')}-parts-{uuid.uuid4().hex[:12]}"
    try:
        header.write.options(**_EXACT_TEXT).csv(f"{parts}/header")
        out.write.options(**_EXACT_TEXT | {"header": "false"}).csv(f"{parts}/rows")
        made = _part_files(files, file_path(f"{parts}/header")) + _part_files(files, file_path(f"{parts}/rows"))
        sources = df.sparkSession.sparkContext._gateway.new_array(file_path, len(made))
        for i, part in enumerate(made):
            sources[i] = part
        joined = file_path(f"{parts}/joined")
        files.create(joined).close()
        files.concat(joined, sources)
        # Spark puts a file with just the header in place; the joined one takes its name.
        header.write.mode(mode).options(**_EXACT_TEXT).csv(path)
        (placed,) = _part_files(files, file_path(path))
        files.delete(file_path(placed.getParent(), f".{placed.getName()}.crc"), False)
        files.delete(placed, False)
        if not files.rename(joined, placed):
            raise OSError(f"can't move the joined file to {placed}")
    finally:
        files.delete(file_path(parts), True)


def _joining_file_system(spark: SparkSession, path: str):
    """The file system of ``path`` if it can join files, else None."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    files = hadoop.Path(path).getFileSystem(conf)
    if files.getUri().getScheme() == "file":
        files = hadoop.FileSystem.getLocal(conf).getRaw()  # the form with checksum files beside the data can't
    return files if files.hasPathCapability(hadoop.Path(path), "fs.capability.paths.concat") else None


def _part_files(files, folder) -> list:
    """Paths of the part files in ``folder`` that aren't empty, in partition order."""
    found = [s for s in files.listStatus(folder) if s.getPath().getName().startswith("part-") and s.getLen() > 0]
    return [s.getPath() for s in sorted(found, key=lambda s: int(s.getPath().getName().split("-")[1]))]


def write_single_csv(df: DataFrame, path: str, overwrite: bool = False, sort_key: str | None = None) -> None:
    write_csv(df, path, overwrite=overwrite, single_file=True, sort_key=sort_key)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, failfast: bool = True, multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header into the declared schema, binding columns by header name.

    All files under ``path`` must list their columns in one order, which may differ from the declared one.
    ``multi_line`` says that values may hold line breaks.  Large files are split across tasks either way, and
    rows come in the order of the file.
    """
    reader = spark.read.options(**_EXACT_TEXT).option("nullValue", _READ_NULL_MARKER).option("multiLine", str(multi_line).lower())
    if not multi_line:
        reader = reader.option("lineSep", "\n")  # a carriage return inside a value stays there
    types = {f.name.lower(): f for f in schema.fields}
    header = reader.csv(path).columns
    if sorted(types) != sorted(name.lower() for name in header):
        raise ValueError(f"the header {header} doesn't match the columns {schema.fieldNames()}")
    found = T.StructType([types[name.lower()] for name in header])
    mode = "FAILFAST" if failfast else "PERMISSIVE"
    if multi_line:
        lines = _file_lines(spark, path)
        breaks = lines.groupBy("file", "start").agg(F.sum("odd").alias("odd")).collect()  # one small row per split
        if not any(split.odd for split in breaks):  # no value holds a line break
            return read_csv(spark, path, schema, failfast)
        breaks = spark.createDataFrame(breaks, "file string, start long, odd long")
        options = _EXACT_TEXT | {"nullValue": _READ_NULL_MARKER, "multiLine": "true", "mode": mode}
        row = F.from_csv("record", F.lit(", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found)), options)
        return _records(lines, breaks).select(row.alias("row")).select(*[f"row.{name}" for name in schema.fieldNames()])
    reader = reader.option("enforceSchema", "false").option("mode", mode)
    return reader.schema(found).csv(path).select(*schema.fieldNames())


def _file_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file, start, place, line, odd)``: the lines of each split of a file in order; ``odd`` is 1 if its quotes are odd in number."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
        (quotes % 2).alias("odd"),
    )


def _records(lines: DataFrame, breaks: DataFrame) -> DataFrame:
    """``record``: the data records of the files, in order, each with all its lines.

    After an odd number of lines with odd quotes, a value is still open: the next line belongs to it.  The count
    goes on from one split (at ``breaks``) to the next, so a task handles one split, not one file.
    """
    splits = Window.partitionBy("file").orderBy("start")
    before = breaks.select("file", "start", (F.sum("odd").over(splits) - F.col("odd")).alias("before"))
    within = Window.partitionBy("file", "start").orderBy("place")
    lines = lines.join(F.broadcast(before), ["file", "start"])
    lines = lines.withColumns({
        "seen": F.col("before") + F.sum("odd").over(within) - F.col("odd"),
        "header": (F.col("start") == 0) & (F.row_number().over(within) == 1),
    }).where("NOT header")
    whole = (F.col("seen") % 2 == 0) & (F.col("odd") == 0)
    single = lines.where(whole & (F.col("line") != "")).select("file", "start", "place", F.col("line").alias("record"))
    broken = lines.where(~whole).groupBy("file", F.floor(F.col("seen") / 2).alias("value"))
    broken = broken.agg(F.sort_array(F.collect_list(F.struct("start", "place", "line"))).alias("parts"))
    broken = broken.select("file", F.col("parts")[0]["start"].alias("start"), F.col("parts")[0]["place"].alias("place"), F.array_join("parts.line", "\n").alias("record"))
    return single.unionByName(broken).orderBy("file", "start", "place").select("record")
