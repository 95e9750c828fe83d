"""Raw posting lines: the headerless, unquoted, comma-separated dump.

Layout of a line: ``postingType,id,[acceptedAnswer],[parentId],score[,tag]``.
Fields are split at every comma with no quoting, trimming or Unicode folding,
and trailing empty fields are dropped, so ``2,9,,1,4,`` and ``2,9,,1,4`` both
carry no tag.  A line is valid when at least five fields remain, fields 1, 2
and 5 are integers and fields 3 and 4 are empty or integers.  Further fields
after the tag are ignored.  Every line lands in exactly one of two outputs:
the typed postings or the quarantine with its reason.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from threadcluster import schemas
from threadcluster.functions.integers import strict_integer

TOO_FEW_FIELDS = "too_few_fields"
BAD_INTEGER = "bad_integer"
VALID = "valid"


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless text file (or folder of them), one row per line."""
    return spark.read.text(path)


def _optional_integer(field, type_name: str):
    return F.when(field == "", F.lit(None).cast(type_name)).otherwise(strict_integer(field, type_name))


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse every line; ``reason`` is null for valid lines.

    Returns the six posting columns (null on rejected lines), the original
    ``line`` and ``reason`` ('too_few_fields' or 'bad_integer').
    """
    value = F.col(value_col)
    fields = F.split(F.regexp_replace(value, r",+\z", ""), ",", -1)
    parsed = lines.select(value.alias("line"), fields.alias("_f"))
    f = [F.get(F.col("_f"), i) for i in range(6)]
    parsed = parsed.select(
        "line",
        F.size("_f").alias("_n"),
        strict_integer(f[0], "int").alias("posting_type"),
        strict_integer(f[1], "bigint").alias("id"),
        _optional_integer(f[2], "bigint").alias("accepted_answer"),
        _optional_integer(f[3], "bigint").alias("parent_id"),
        strict_integer(f[4], "int").alias("score"),
        f[5].alias("tags"),
        (f[2] == "").alias("_acc_empty"),
        (f[3] == "").alias("_par_empty"),
    )
    ok = (
        F.col("posting_type").isNotNull() & F.col("id").isNotNull() & F.col("score").isNotNull()
        & (F.col("_acc_empty") | F.col("accepted_answer").isNotNull())
        & (F.col("_par_empty") | F.col("parent_id").isNotNull())
    )
    reason = (F.when(F.col("_n") < 5, F.lit(TOO_FEW_FIELDS))
              .when(~ok, F.lit(BAD_INTEGER)))
    return parsed.select(
        "posting_type", "id", "accepted_answer", "parent_id", "score", "tags", "line",
        reason.alias("reason"),
    )


def _fail_on_first_reject(parsed: DataFrame) -> None:
    bad = parsed.where(F.col("reason").isNotNull()).select("line", "reason").limit(1).collect()
    if bad:
        raise ValueError(f"rejected posting line ({bad[0]['reason']}): {bad[0]['line']!r}")


def load_postings_from_lines(lines: DataFrame, on_invalid: str = "drop", value_col: str = "value") -> DataFrame:
    """Typed postings from raw lines; repeated lines give repeated rows.

    ``on_invalid='error'`` fails on the first rejected line; ``'drop'`` sets
    rejected lines aside (see :func:`parse_rejects`).
    """
    parsed = parse_lines(lines, value_col)
    if on_invalid == "error":
        _fail_on_first_reject(parsed)
    elif on_invalid != "drop":
        raise ValueError("on_invalid must be 'drop' or 'error'")
    return parsed.where(F.col("reason").isNull()).select(
        "posting_type", "id", "accepted_answer", "parent_id", "score", "tags")


def parse_rejects(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Quarantine: each rejected line unchanged, with its reason."""
    return parse_lines(lines, value_col).where(F.col("reason").isNotNull()).select("line", "reason")


def parse_error_summary(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Rows per parse outcome ('valid', 'too_few_fields', 'bad_integer')."""
    outcome = F.coalesce(F.col("reason"), F.lit(VALID))
    return (parse_lines(lines, value_col).select(outcome.alias("outcome"))
            .groupBy("outcome").agg(F.count(F.lit(1)).alias("n_lines")))


# A parsed dump as written by :func:`write_parsed_lines`: the posting columns
# (null on rejected lines), the raw line and reason (null on valid lines) and
# the partition column ``outcome``.
PARSED = T.StructType([
    *schemas.POSTINGS.fields,
    T.StructField("line", T.StringType(), True),
    T.StructField("reason", T.StringType(), True),
    T.StructField("outcome", T.StringType(), True),
])


REFUSED = "rejected posting line"


def write_parsed_lines(lines: DataFrame, path: str, value_col: str = "value", strict: bool = False) -> None:
    """Parse every line once and write one table partitioned by outcome.

    A single scan of the dump feeds both the typed postings
    (``outcome=valid``) and the quarantine (the other outcomes); rejected
    lines keep their raw text, valid ones do not store it twice.
    ``strict`` fails the job at the first rejected line instead.
    """
    parsed = parse_lines(lines, value_col)
    rejected = F.col("reason").isNotNull()
    refused = F.raise_error(F.concat(F.lit(f"{REFUSED} ("), "reason", F.lit("): "), "line")).cast("string")
    parsed.select(
        *schemas.POSTING_COLUMNS,
        F.when(rejected, F.col("line")).alias("line"),
        "reason",
        F.when(rejected, refused if strict else F.col("reason")).otherwise(VALID).alias("outcome"),
    ).write.mode("overwrite").partitionBy("outcome").parquet(path)


def read_parsed_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(postings, rejects)`` of a table written by :func:`write_parsed_lines`.

    Each side reads only its own partitions.
    """
    table = spark.read.schema(PARSED).parquet(path)
    postings = table.where(F.col("outcome") == VALID).select(*schemas.POSTING_COLUMNS)
    rejects = table.where(F.col("outcome") != VALID).select("line", "reason")
    return postings, rejects


def ingest_lines(lines: DataFrame, path: str, on_invalid: str = "drop",
                 value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Write the parsed dump to ``path``; return its postings and rejects.

    ``on_invalid='error'`` fails the job at the first rejected line.
    """
    if on_invalid not in ("drop", "error"):
        raise ValueError("on_invalid must be 'drop' or 'error'")
    try:
        write_parsed_lines(lines, path, value_col, strict=on_invalid == "error")
    except PySparkException as err:
        if REFUSED not in str(err):
            raise
        raise ValueError(str(err)[str(err).index(REFUSED):].splitlines()[0]) from err
    return read_parsed_lines(lines.sparkSession, path)
