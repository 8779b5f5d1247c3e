"""Small delimited-text readers: inferred-type tables and single-field series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_inferred(spark: SparkSession, path: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Delimited text with inferred column types; blanks after separators are ignored.

    Inference scans the input once more, so prefer an explicit schema for large inputs.
    """
    return (
        spark.read.option("sep", sep)
        .option("header", header)
        .option("inferSchema", True)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .csv(path)
    )


def read_field_series(spark: SparkSession, path: str, name: str, kind: str = "double",
                      header: bool = False) -> DataFrame:
    """A one-field export (one value per line) as column ``name``; a header line is replaced by ``name``."""
    return spark.read.schema(f"{name} {kind}").option("header", header).csv(path)


def read_named_csv(spark: SparkSession, path: str, schema: str, source: str) -> DataFrame:
    """Columns of ``schema`` from CSV files with a header, found by name in whatever order they stand.

    Further columns are left out, absent ones and values of another type are
    null.  ``source`` names the column that tells recordings apart; it is the
    file's name where the files lack it.  All files of ``path`` have one header.
    """
    raw = spark.read.option("header", True).csv(path)
    names = {name.strip(): F.trim(F.col(f"`{name}`")) for name in raw.columns}
    names.setdefault(source, F.col("_metadata.file_name"))
    fields = StructType.fromDDL(schema)
    return raw.select(*[names.get(f.name, F.lit(None)).try_cast(f.dataType).alias(f.name) for f in fields])
