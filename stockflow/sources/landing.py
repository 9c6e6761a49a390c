"""Strict loading of the raw CSV landing area.

The landing area holds the three feeds as CSV files, one row per physical
line: (file_name, feed, line_no, line). Everything is done per line with
column expressions; what belongs to a file (its header, its verdict) is a
per-file aggregate joined back to the lines. Lines meet their header in parts
of ``LINES_PER_PART`` lines and verdicts are combined before they are shuffled,
so no file, however large, has to fit in one task.

Rules, per file:

* One trailing carriage return is dropped from every line; line 1 is the
  header. Fields are split on commas; a field wrapped in double quotes may
  hold commas, and a doubled quote inside stands for one quote.
* Columns bind by header name, so column order may vary and unknown columns
  (such as ``note``) are ignored.
* The whole file is rejected, with no rows, if its header lacks a required
  column, if a non-empty data line has another field count than the header,
  or if a non-empty required field fails its strict cast. Integers are an
  optional minus sign and digits within range; dates are valid calendar dates
  written yyyy-MM-dd.
* Otherwise there is one row per non-empty data line, repeats included.
  Empty fields are NULL and text is kept exactly (``NA`` is text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructType

from stockflow import schemas

FEED_SCHEMAS: dict[str, StructType] = {
    "orders": schemas.ORDERS,
    "production": schemas.PRODUCTION,
    "inventory": schemas.INVENTORY,
}

# Lines of one file that are parsed together.
LINES_PER_PART = 100_000

# One CSV field preceded by its comma (a comma is prepended to every line): a
# quoted field that ends at a comma or the end of the line, or any run of
# non-comma characters. The quoted form is written as an unrolled loop with
# possessive quantifiers so that long fields never recurse or backtrack.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_fields(text: Column) -> Column:
    """Split one CSV line into its fields, unquoting quoted ones."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(r'(?s)\A".*"\z') & (F.length(f) >= 2),
            F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def _valid(value: Column, dtype) -> Column:
    """True when a non-NULL text value passes the strict cast to ``dtype``."""
    if isinstance(dtype, (IntegerType, LongType)):
        return value.rlike(INTEGER_PATTERN) & value.try_cast(dtype.simpleString()).isNotNull()
    if isinstance(dtype, DateType):
        return value.rlike(DATE_PATTERN) & value.try_cast("date").isNotNull()
    return F.lit(True)


def annotate_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Every line of the feed's files with its bound values and first problem.

    Columns: file_name, feed, line_no, is_data, the schema's columns as raw
    text (``_v_<name>``), ``_problem`` (text or NULL) for data lines and
    ``_header_problem`` for the file. Each file's header is repeated for every
    part of the file, so that the parts are joined and parsed by tasks of their own.
    """
    schema = FEED_SCHEMAS[feed]
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    base = lines.where(F.col("feed") == feed).select(
        "line_id",
        "file_name",
        "feed",
        "line_no",
        text.alias("text"),
        F.floor(F.col("line_no") / LINES_PER_PART).alias("_part"),
    )
    parts = base.select("file_name", "_part").distinct()
    headers = (
        base.where(F.col("line_no") == 1)
        .groupBy("file_name")
        .agg(F.min_by(split_fields(F.col("text")), F.col("line_id")).alias("header"))
        .join(parts, "file_name")
    )
    parsed = base.withColumn("fields", split_fields(F.col("text"))).join(
        headers, ["file_name", "_part"], "left"
    )
    names = schema.fieldNames()
    positions = {n: F.array_position(F.col("header"), n) for n in names}
    missing = F.filter(
        F.array(*[F.when(positions[n] == 0, F.lit(n)) for n in names]), lambda x: x.isNotNull()
    )
    header_problem = (
        F.when(F.col("header").isNull(), F.lit("no header line"))
        .when(F.size(missing) > 0, F.concat(F.lit("missing column: "), F.array_join(missing, ", ")))
    )
    values = {
        n: F.nullif(
            F.when(positions[n] > 0, F.try_element_at(F.col("fields"), positions[n].cast("int"))),
            F.lit(""),
        )
        for n in names
    }
    is_data = (F.col("line_no") > 1) & (F.col("text") != "")
    line_tag = F.concat(F.lit("line "), F.col("line_no").cast("string"), F.lit(": "))
    problem = F.when(
        F.size("fields") != F.size("header"),
        F.concat(
            line_tag,
            F.size("fields").cast("string"),
            F.lit(" fields, header has "),
            F.size("header").cast("string"),
        ),
    )
    for f in schema.fields:
        if isinstance(f.dataType, (IntegerType, LongType, DateType)):
            v = values[f.name]
            problem = problem.when(
                v.isNotNull() & ~_valid(v, f.dataType),
                F.concat(line_tag, F.lit(f"bad {f.name} value")),
            )
    return parsed.select(
        "file_name",
        "feed",
        "line_no",
        is_data.alias("is_data"),
        *[values[n].alias(f"_v_{n}") for n in names],
        F.when(is_data & header_problem.isNull(), problem).alias("_problem"),
        header_problem.alias("_header_problem"),
    )


def load_feed_files(lines: DataFrame, feed: str) -> DataFrame:
    """Typed rows of every accepted file of ``feed``: (file_name, line_no, columns...).

    The verdict per file is a partial aggregation; the accepted files are
    semi-joined back to their data lines.
    """
    schema = FEED_SCHEMAS[feed]
    annotated = annotate_lines(lines, feed)
    bad = F.col("_problem").isNotNull() | F.col("_header_problem").isNotNull()
    accepted = (
        annotated.groupBy("file_name")
        .agg(F.max(bad).alias("_rejected"))
        .where(~F.col("_rejected"))
        .select("file_name")
    )
    kept = annotated.where(F.col("is_data")).join(accepted, "file_name", "left_semi")
    return kept.select(
        "file_name",
        "line_no",
        *[F.col(f"_v_{f.name}").try_cast(f.dataType.simpleString()).alias(f.name) for f in schema.fields],
    )


def file_audit(lines: DataFrame) -> DataFrame:
    """Per landing file: feed, data line count, accepted and the first problem.

    ``data_lines`` counts non-empty lines after the header. Files of an
    unknown feed are reported as rejected.
    """
    parts = []
    for feed in FEED_SCHEMAS:
        annotated = annotate_lines(lines, feed)
        parts.append(
            annotated.groupBy("file_name").agg(
                F.first("feed").alias("feed"),
                F.count_if(F.col("is_data")).alias("data_lines"),
                F.first("_header_problem", ignorenulls=True).alias("_header_problem"),
                F.min_by("_problem", F.when(F.col("_problem").isNotNull(), F.col("line_no"))).alias(
                    "_first_problem"
                ),
            )
        )
    known = parts[0]
    for p in parts[1:]:
        known = known.unionByName(p)
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    unknown = (
        lines.where(~F.col("feed").isin(list(FEED_SCHEMAS)))
        .groupBy("file_name")
        .agg(
            F.first("feed").alias("feed"),
            F.count_if((F.col("line_no") > 1) & (text != "")).alias("data_lines"),
        )
        .select(
            "file_name",
            "feed",
            "data_lines",
            F.lit("unknown feed").alias("_header_problem"),
            F.lit(None).cast("string").alias("_first_problem"),
        )
    )
    reason = F.coalesce(F.col("_header_problem"), F.col("_first_problem"))
    return (
        known.unionByName(unknown)
        .select(
            "file_name",
            "feed",
            F.col("data_lines").cast("long").alias("data_lines"),
            reason.isNull().alias("accepted"),
            reason.alias("reason"),
        )
        .orderBy("file_name")
    )


def lines_from_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Landing lines read straight from CSV files under ``path``.

    Lines end at a newline and are numbered from 1; ``feed`` is the name of the
    folder holding the file, ``file_name`` its path relative to ``path``. Spark
    splits large files into blocks: lines are numbered within their block, after
    the lines of the blocks before it. Spark leaves empty files out. The result
    feeds :func:`load_feed_files`.
    """
    files = spark.read.option("recursiveFileLookup", True).text(path.rstrip("/"), lineSep="\n")
    read = files.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_order"),
        F.col("value").alias("line"),
    )
    in_file = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        read.groupBy("_path", "_block")
        .agg(F.count("*").alias("_lines"))
        .select("_path", "_block", F.coalesce(F.sum("_lines").over(in_file), F.lit(0)).alias("_before"))
    )
    in_block = F.row_number().over(Window.partitionBy("_path", "_block").orderBy("_order"))
    numbered = (
        read.withColumn("_at", in_block)
        .join(before, ["_path", "_block"])
        .select("_path", (F.col("_before") + F.col("_at") - 1).alias("_pos"), "line")
    )
    return _landing_columns(numbered, path)


def lines_from_whole_files(files: DataFrame, path: str) -> DataFrame:
    """Split whole-file text rows (``value`` plus file metadata) into landing lines."""
    lines = files.select(
        F.col("_metadata.file_path").alias("_path"), F.posexplode(F.split("value", "\n")).alias("_pos", "line")
    )
    return _landing_columns(lines, path)


def _landing_columns(lines: DataFrame, path: str) -> DataFrame:
    """The columns of the landing table for lines (_path, _pos from 0, line) of files under ``path``."""
    root = path.rstrip("/").split("://")[-1]
    named = lines.withColumn("file_name", F.regexp_replace("_path", "^.*?" + _escape(root) + "/", ""))
    return named.select(
        F.xxhash64("file_name", "_pos").alias("line_id"),
        "file_name",
        F.element_at(F.split("file_name", "/"), -2).alias("feed"),
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        "line",
    )


def _escape(text: str) -> str:
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + c if c in special else c for c in text)
