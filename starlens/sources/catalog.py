"""Product catalogue deliveries: raw CSV lines parsed into typed product rows.

Each delivered file starts with a header of the 11 product columns. Fields are separated
by commas with no quoting, empty fields mean unknown, cost uses a decimal point and
start_date is written dd-MM-yyyy. Lines are parsed and validated entirely with built-in
expressions, one line at a time, so files of any size parse in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.sources.schemas import PRODUCTS

FIELD_COUNT = len(PRODUCTS.fields)
DATE_FORMAT = "dd-MM-yyyy"
# Reasons a line is quarantined, in the order they are checked.
REASONS = ("wrong_field_count", "bad_product_key", "bad_product_id", "bad_cost", "bad_start_date")


def _field(i: int) -> Column:
    return F.col("__fields")[i]


def _empty_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify every line of `lines` (file_name, line_number, line_text).

    Returns the input keys plus `kind` (`blank`, `header` or `data`), `reason` (NULL
    for a valid data line, else the first failed check) and the 11 product columns typed
    by the declared product schema (NULL where the line is not valid).
    """
    text = F.col("line_text")
    # Drop one trailing carriage return, nothing else.
    body = F.when(text.endswith("\r"), F.expr("substring(line_text, 1, length(line_text) - 1)")).otherwise(text)
    parsed = lines.select("file_name", "line_number", body.alias("__body"))
    parsed = parsed.withColumn("__fields", F.split(F.col("__body"), ",", -1))
    kind = (F.when(F.trim(F.col("__body")) == "", "blank")
            .when(_field(0) == "product_key", "header").otherwise("data"))

    key, pid, cost, start = _field(0), _field(1), _field(8), _field(10)
    key_num = F.expr("try_cast(__fields[0] AS BIGINT)")
    pid_num = F.expr("try_cast(__fields[1] AS BIGINT)")
    cost_num = F.expr("try_cast(__fields[8] AS DECIMAL(18,2))")
    start_day = F.expr(f"try_to_date(__fields[10], '{DATE_FORMAT}')")
    checks = [
        (F.size("__fields") != FIELD_COUNT, REASONS[0]),
        (~key.rlike(r"^[0-9]+\z") | key_num.isNull() | (key_num <= 0), REASONS[1]),
        ((pid != "") & (~pid.rlike(r"^[0-9]+\z") | pid_num.isNull()), REASONS[2]),
        ((cost != "") & (~cost.rlike(r"^[0-9]+(\.[0-9]{1,2})?\z") | cost_num.isNull()), REASONS[3]),
        ((start != "") & (~start.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z") | start_day.isNull()), REASONS[4]),
    ]
    reason = F.when(checks[0][0], F.lit(checks[0][1]))
    for cond, label in checks[1:]:
        reason = reason.when(cond, F.lit(label))
    classified = parsed.select("*", kind.alias("kind")).withColumn(
        "reason", F.when(F.col("kind") == "data", reason))

    valid = (F.col("kind") == "data") & F.col("reason").isNull()
    typed = []
    for i, field in enumerate(PRODUCTS.fields):
        raw = _empty_to_null(_field(i))
        if field.name == "start_date":
            value = F.expr(f"try_to_date(nullif(__fields[{i}], ''), '{DATE_FORMAT}')")
        else:
            value = raw.cast(field.dataType)
        typed.append(F.when(valid, value).alias(field.name))
    return classified.select("file_name", "line_number", "kind", "reason", *typed)


def valid_products(parsed: DataFrame) -> DataFrame:
    """Valid data lines: file_name, line_number and the 11 typed product columns."""
    return (parsed.where((F.col("kind") == "data") & F.col("reason").isNull())
            .drop("kind", "reason"))


def quarantined(parsed: DataFrame) -> DataFrame:
    """Invalid data lines with file, line number and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_number", "reason")


COLUMNS = [f.name for f in PRODUCTS.fields]
SOURCE = ["epoch", "file_name", "line_number"]  # order of a product's states


def new_states(stored: DataFrame, products: DataFrame, valid: DataFrame, run: int) -> DataFrame:
    """States of products that `stored` (SOURCE and COLUMNS) does not hold yet.

    A product's states are its row in the dimension and the valid delivered lines, each with the
    file and line it came from. When the dimension's row has changed since the last run, it
    starts a new epoch: it comes after all earlier states, and before the lines that are
    delivered now. So do the lines of a file that is sent again with other contents. Other lines
    join the current epoch, wherever their file belongs."""
    row = F.struct(*COLUMNS)
    last = stored.groupBy("product_key").agg(
        F.max("epoch").alias("epoch"), F.max_by(F.when(F.col("file_name").isNull(), row), F.when(
            F.col("file_name").isNull(), F.col("epoch"))).alias("known"))
    lines, place = valid.dropDuplicates(["file_name", "line_number"]), ["file_name", "line_number"]
    sent = stored.where("file_name IS NOT NULL").groupBy(*place).agg(F.max_by(row, "epoch").alias("sent"))
    corrected = (lines.join(sent, place).where(~row.eqNullSafe(F.col("sent")))
                 .select("product_key", F.lit(True).alias("corrected")).distinct())
    now = products.select("product_key", row.alias("row")).join(last, "product_key", "full").join(corrected, "product_key", "left")
    changed = F.col("row").isNotNull() & ~F.col("row").eqNullSafe(F.col("known"))
    epochs = now.select("product_key", "row", changed.alias("changed"),
                        F.when(changed | F.col("corrected"), F.lit(run)).otherwise(F.col("epoch")).alias("epoch"))
    rows = epochs.where("changed").select("epoch", F.lit(None).cast("string").alias("file_name"),
                                          F.lit(None).cast("long").alias("line_number"), "row.*")
    lines = (lines.join(epochs.select("product_key", "epoch"), "product_key", "left")
             .withColumn("epoch", F.coalesce("epoch", F.lit(run))).join(stored, ["product_key", *SOURCE], "left_anti"))
    return rows.unionByName(lines.select(*SOURCE, *COLUMNS))


def product_versions(states: DataFrame) -> DataFrame:
    """The distinct states of each product in order: a state equal to the one before it is dropped,
    a return to earlier values is a new version. Adds `version_number` (from 1) and `is_current`."""
    row, product = F.struct(*COLUMNS), Window.partitionBy("product_key")
    ordered = product.orderBy("epoch", F.col("file_name").asc_nulls_first(), "line_number")
    kept = states.withColumn("__before", F.lag(row).over(ordered)).where(~row.eqNullSafe(F.col("__before")))
    return (kept.withColumn("version_number", F.row_number().over(ordered))
            .withColumn("is_current", F.col("version_number") == F.count("*").over(product)).drop("__before"))


def read_product_csv(spark, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Read product catalogue CSV files (header line, CRLF or LF endings, unquoted
    fields, empty fields as NULL, `dd-MM-yyyy` dates) with the declared product schema.

    `FAILFAST` stops at the first malformed line; use `parse_lines` on the files' lines to
    quarantine bad lines instead of stopping.
    """
    return (spark.read.schema(PRODUCTS)
            .option("header", "true")
            .option("dateFormat", DATE_FORMAT)
            .option("quote", "\u0000")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("mode", mode)
            .csv(path))
