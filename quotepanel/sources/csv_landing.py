"""Per-company CSV files as landed price lines.

Each file holds one company's history with a header row.  Files written by
different tools may order their columns differently, and a multi-file CSV
scan binds columns by position, so the files are grouped by header layout
and each group is scanned with a schema in its own column order; the groups
are then combined by column name.  Every line gets the columns of the
``price_lines`` table: its file, the file's modification time as the landing
time, and a ``line_id`` that grows with the line's position in its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotepanel.schemas import PRICE_LINE_SCHEMA

# Header names of the price files in lower case, each mapped to the line column it fills.
HEADER_COLUMNS = {
    "date": "published_date",
    "published_date": "published_date",
    "open": "open",
    "high": "high",
    "low": "low",
    "close": "close",
    "volume": "volume",
}
REQUIRED = ("published_date", "close")


def header_layouts(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Header line of every file under ``path``, grouped: ``{header: [files]}``.

    Only the first line of each file's first block is kept, so the grouped
    result has one small row per file.
    """
    heads = (
        spark.read.text(path, lineSep="\n")
        .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("b"),
                F.monotonically_increasing_id().alias("_i"))
        .where(F.col("b") == 0)
        .groupBy("file")
        .agg(F.min_by("value", "_i").alias("header"))
    )
    layouts: dict[str, list[str]] = {}
    for r in heads.collect():
        layouts.setdefault(r["header"].strip(), []).append(r["file"])
    return layouts


def read_price_csvs(spark: SparkSession, path: str) -> DataFrame:
    """Landed lines of every CSV file under ``path``, with the ``price_lines`` columns.

    Header names count in any case.  A file without a date or a close column
    is an error.  ``line_id`` numbers the lines of all files together; a
    file's splits are planned in offset order, so within a file a larger id
    is a later line, which is all the last-line-wins rule needs.
    """
    parts = []
    for header, files in sorted(header_layouts(spark, path).items()):
        names = [h.strip().strip('"') for h in header.lstrip("\ufeff").split(",")]
        filled = [HEADER_COLUMNS.get(n.lower()) for n in names]
        if missing := [c for c in REQUIRED if c not in filled]:
            raise ValueError(f"no column for {', '.join(missing)} in the header {header!r} of {files[0]}")
        schema = T.StructType([T.StructField(f"_{at}", T.StringType(), True) for at in range(len(names))])
        df = spark.read.options(header=True, enforceSchema=True, lineSep="\n").schema(schema).csv(files)
        parts.append(df.select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
            *[F.col(f"_{at}").alias(c) for at, c in enumerate(filled) if c and c not in filled[:at]],
        ))
    if not parts:
        return spark.createDataFrame([], PRICE_LINE_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    out = out.withColumn("line_id", F.monotonically_increasing_id())
    # Unreadable numbers become NULL rather than failing the whole scan.
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) if f.name in out.columns
             else F.lit(None).cast(f.dataType).alias(f.name) for f in PRICE_LINE_SCHEMA.fields]
    return out.select(*typed)
