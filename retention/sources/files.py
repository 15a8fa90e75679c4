"""CSV exports and named Parquet stages.

A CSV export is read with its header. Files that are not valid UTF-8 are found
by checking their raw lines (the text source keeps the bytes as they are) and
re-read as Latin-1, so one badly encoded file does not garble the others.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def invalid_utf8_files(spark: SparkSession, path: str) -> list[str]:
    """Files under ``path`` with at least one line that is not valid UTF-8 (a bounded list of names)."""
    lines = spark.read.text(path).select(F.input_file_name().alias("file"), F.is_valid_utf8("value").alias("ok"))
    return [r["file"] for r in lines.where(~F.col("ok")).select("file").distinct().collect()]


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Headed CSV; a file that isn't valid UTF-8 is read wholly as Latin-1. A missing path raises.

    Fields in quotes may hold commas, line breaks and doubled quotes. So a file is read by one task; large exports come as
    many files. An empty field is null, in quotes or not; all other text stays as it is."""
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"', lineSep="\n", enforceSchema=schema is None)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    names = spark.read.text(path).select(F.input_file_name().alias("file")).distinct()
    latin = invalid_utf8_files(spark, path)
    utf8 = [row["file"] for row in names.where(~F.col("file").isin(latin)).collect()]
    parts = [reader.option("encoding", code).csv(files) for code, files in (("UTF-8", utf8), ("ISO-8859-1", latin)) if files]
    if not parts:
        return reader.csv(path)
    loaded = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    texts = [field.name for field in loaded.schema.fields if isinstance(field.dataType, StringType)]
    return loaded.withColumns({name: F.nullif(F.col(name), F.lit("")) for name in texts})


STAGE_ORDER = ["features", "cleaned", "raw"]


def stage_path(root: str, name: str) -> str:
    return os.path.join(root, name)


def write_stage(df: DataFrame, root: str, name: str) -> str:
    """Write a named stage as Parquet (replacing that stage)."""
    target = stage_path(root, name)
    df.write.mode("overwrite").parquet(target)
    return target


def read_stage(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(stage_path(root, name))


def read_best_stage(spark: SparkSession, root: str, order: list[str] = STAGE_ORDER,
                    label: str | None = "Exited") -> DataFrame:
    """The first stage that exists of ``order``; a ``.csv`` path is read as CSV. Raises if the label is
    required and absent."""
    for name in order:
        for candidate in (stage_path(root, name), stage_path(root, name) + ".parquet", stage_path(root, name) + ".csv"):
            try:
                df = read_csv(spark, candidate) if candidate.endswith(".csv") else spark.read.parquet(candidate)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                continue
            if label is not None and label not in df.columns:
                raise ValueError(f"stage {candidate} has no {label} column")
            return df
    raise FileNotFoundError(f"none of the stages {order} exists under {root}")
