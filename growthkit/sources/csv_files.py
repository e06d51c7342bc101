"""CSV exports read with a declared schema and a quarantine for bad lines.

Every field is first read as text under the declared column names, so that no
type is ever inferred and a value that does not fit its column can be reported
instead of silently becoming NULL.  Empty fields and the token ``NA`` mean
missing; all other text is kept byte for byte, outer spaces included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthkit.sources.tables import SCHEMAS

CORRUPT = "_corrupt_record"
MISSING_TOKENS = ("NA",)


def _typed(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return raw
    return raw.try_cast(dtype)


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    quarantine_path: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header into ``schema``.

    Lines with the wrong number of fields, or with a value that cannot be
    converted to its column's type, are left out of the result; when
    ``quarantine_path`` is given they are written there as Parquet with their
    text and the reason.  ``multi_line`` allows quoted line breaks at the cost
    of reading each file in one task.
    """
    text_schema = T.StructType(
        [T.StructField(f.name, T.StringType()) for f in schema.fields]
        + [T.StructField(CORRUPT, T.StringType())]
    )
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("escape", '"')
        .option("multiLine", multi_line)
        # With pruned columns Spark splits only part of a line and can't tell whether it fits.
        .option("columnPruning", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    cleaned = [
        F.when(F.col(f.name).isin(*MISSING_TOKENS), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
        for f in schema.fields
    ]
    line = F.coalesce(CORRUPT, F.to_csv(F.struct(*[f.name for f in schema.fields]), {"escape": '"'}))
    staged = raw.select(*cleaned, F.col(CORRUPT), line.alias("_line"))
    typed_cols = [_typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields]
    misfits = [
        F.when(F.col(f.name).isNotNull() & _typed(F.col(f.name), f.dataType).isNull(), F.lit(f.name))
        for f in schema.fields
        if not isinstance(f.dataType, T.StringType)
    ]
    reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("malformed line")).otherwise(
        F.concat_ws(",", *misfits) if misfits else F.lit("")
    )
    checked = staged.select(*typed_cols, "_line", reason.alias("_reason"))
    good = checked.where(F.col("_reason") == "").drop("_line", "_reason")
    if quarantine_path is not None:
        bad = checked.where(F.col("_reason") != "").select(
            F.col("_line").alias("raw_line"),
            F.col("_reason").alias("reason"),
        )
        bad.write.mode("overwrite").parquet(quarantine_path)
    return good


def read_applications_csv(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read the credit-applications export with the applications schema."""
    return read_csv_typed(spark, path, SCHEMAS["applications"], quarantine_path)
