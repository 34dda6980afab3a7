"""Loan cohort files: raw text listings in, typed loan records out.

Cohort CSV files carry a preamble line, the header on line 2, quoted rows that may
span lines, and footer or separator rows. Every value arrives as text; ingest types
the known columns and passes the rest through unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.config import (
    LOAN_MONTH_COLUMNS,
    LOAN_NUMBER_COLUMNS,
    LOAN_PERCENT_COLUMNS,
    LOAN_TEXT_COLUMNS,
)
from lendscope.functions.dates import parse_month_text
from lendscope.functions.numbers import is_ascii_digits, parse_decimal, parse_percent

#: Columns that a cohort file may have.
MAX_COLUMNS = 255

TYPED_LOAN_COLUMNS = (
    ("loan_id", "source_file", "id", "member_id")
    + LOAN_NUMBER_COLUMNS + LOAN_PERCENT_COLUMNS + LOAN_MONTH_COLUMNS + LOAN_TEXT_COLUMNS
)


def read_loan_csv(spark: SparkSession, paths: list[str] | str, max_columns: int = MAX_COLUMNS) -> DataFrame:
    """Read raw cohort CSV files, or a folder of them, whose header follows a preamble.

    All files are read as one table of quoted multi-line CSV. The first record of a file
    that names both `id` and `loan_status` is its header, and tells where each column is in
    that file, so files may order their columns differently or lack some, which are
    NULL there. Values stay text as given; empty fields, quoted or not, are NULL. Every row
    gets a `loan_id` of its own for this read; save the rows to keep the ids. Preamble and
    footer rows remain and are quarantined by `typed_loans`.

    Only column names reach the driver. A file wider than `max_columns` fails the read.
    """
    schema = T.StructType([T.StructField(f"c{k}", T.StringType()) for k in range(max_columns + 1)])
    raw = (spark.read.schema(schema).option("multiLine", "true").option("escape", '"').option("quote", '"').csv(paths)
           .select(F.array(*schema.names).alias("fields"), F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_name").alias("source_file"), F.monotonically_increasing_id().alias("loan_id")))
    is_header = F.array_contains("fields", "id") & F.array_contains("fields", "loan_status")
    headers = raw.where(is_header).groupBy("file").agg(F.min_by("fields", "loan_id").alias("header")).persist()
    found = headers.select("file", F.explode("header").alias("name"), F.col("header")[max_columns].alias("beyond")).where(
        "name IS NOT NULL").groupBy("name").agg(F.max("beyond").alias("beyond")).collect()
    if not found:
        raise ValueError("no readable cohort files")
    if any(r["beyond"] is not None for r in found):
        raise ValueError(f"a cohort file has more than {max_columns} columns")
    value = "nullif(get(fields, CAST(array_position(header, {0}) AS INT) - 1), '')"
    names = sorted(r["name"] for r in found)
    quoted = ["'" + n.replace("\\", "\\\\").replace("'", "\\'") + "'" for n in names]
    rows = raw.where(~F.coalesce(is_header, F.lit(False))).join(headers, "file")
    return rows.select("loan_id", "source_file", *[F.expr(value.format(q)).alias(n) for q, n in zip(quoted, names, strict=True)])


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column absent from a frame is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def listing_rows(listings: DataFrame) -> DataFrame:
    """Rows whose `id` is one or more ASCII digits: the real listings."""
    return listings.where(is_ascii_digits("id"))


def quarantined_rows(listings: DataFrame) -> DataFrame:
    """Footer, separator and other non-listing rows."""
    return listings.where(~is_ascii_digits("id"))


def _strict(raw, parsed, what: str):
    """`parsed`, or a task failure naming the value when raw text does not parse."""
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unparseable {what}: "), raw))).otherwise(parsed)


def typed_loans(listings: DataFrame, strict: bool = False) -> DataFrame:
    """Type the listings of all cohort files into one table.

    Numbers: trimmed decimal text, else NULL. Percentages: the number before the
    first `%`. Months: `Mon-yyyy` as the month's first day. Other text passes
    through exactly. Listings written twice stay twice. With `strict=True` a
    non-NULL value that does not parse fails the job instead of becoming NULL.
    Columns that the listings lack are NULL.
    """
    absent = [c for c in ("member_id", *[c for c, _ in field_rules()], *LOAN_TEXT_COLUMNS) if c not in listings.columns]
    listings = listings.withColumns({c: F.lit(None).cast("string") for c in absent})
    cols = [
        F.col("loan_id").cast("bigint").alias("loan_id"),
        F.col("source_file"),
        F.col("id").try_cast("bigint").alias("id"),
        F.when(F.trim("member_id").rlike(r"^[0-9]+\z"),
               F.trim("member_id").try_cast("bigint")).alias("member_id"),
    ]
    for c, rule in field_rules():
        parsed = parse_by_rule(c, rule)
        cols.append((_strict(F.col(c), parsed, c) if strict else parsed).alias(c))
    cols += [F.col(c) for c in LOAN_TEXT_COLUMNS]
    return listing_rows(listings).select(*cols)


def field_rules() -> list[tuple[str, str]]:
    """(column, rule) pairs of every typed loan column, rule in number/percent/month."""
    return ([(c, "number") for c in LOAN_NUMBER_COLUMNS]
            + [(c, "percent") for c in LOAN_PERCENT_COLUMNS]
            + [(c, "month") for c in LOAN_MONTH_COLUMNS])


def parse_by_rule(c: str, rule: str):
    """Apply the ingest parsing rule of a typed column."""
    return {"number": parse_decimal, "percent": parse_percent,
            "month": parse_month_text}[rule](c)
