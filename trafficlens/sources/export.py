"""CSV export of the dashboard, in the dialect the dashboard spreadsheet reads.

UTF-8 without BOM, comma separator, CRLF line ends, minimal quoting (a
field is quoted when it holds a comma, a quote or a line break; quotes are
doubled), empty text for nulls, a header row always written (a header-only
file when there are no rows), previous export replaced.

Lines are encoded with built-in string functions and written with the text
writer: Spark's CSV writer would turn a line break inside a quoted field
into CRLF. The header is a one-row DataFrame that sorts before all rows of a
single file; otherwise it gets a part of its own, and every other part starts
with a header too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.dashboard import DASHBOARD_COLUMNS, LOCALIZED_HEADERS

LINE_SEP = "\r\n"


def csv_field(c: Column) -> Column:
    """One field in minimal-quoting CSV."""
    s = c.cast("string")
    quoted = F.concat(F.lit('"'), F.regexp_replace(s, '"', '""'), F.lit('"'))
    return F.when(s.isNull(), F.lit("")).when(s.rlike('[,"\r\n]'), quoted).otherwise(s)


def csv_line(columns: list[str]) -> Column:
    """A row as one CSV line (without line end)."""
    return F.concat_ws(",", *[csv_field(F.col(c)) for c in columns])


def csv_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """A single ``value`` column holding each row as one CSV line."""
    return df.select(csv_line(columns).alias("value"))


def _header(df: DataFrame, headers: list[str]) -> DataFrame:
    line = ",".join(h if not any(ch in h for ch in ',"\r\n') else '"' + h.replace('"', '""') + '"' for h in headers)
    return df.sparkSession.createDataFrame([(line,)], "value string").coalesce(1)


def write_dashboard_csv(df: DataFrame, path: str, localized: bool = True, single_file: bool = False,
                        order_by: str | None = None, columns: list[str] | None = None) -> None:
    """Write dashboard rows as CSV at ``path``, replacing the previous export.

    By default ``path`` becomes a folder of part files written in parallel,
    the header in each part. With ``single_file`` the rows (ordered by
    ``order_by`` when given) go through one final task into one file named
    ``path``; meant for exports that a spreadsheet opens, not for bulk data.
    """
    columns = columns or DASHBOARD_COLUMNS
    headers = [LOCALIZED_HEADERS.get(c, c) if localized else c for c in columns]
    header = _header(df, headers)
    if not single_file:
        # The first row of each partition brings the header along, so every part file can be read alone.
        first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
        titled = csv_lines(df, columns).withColumn("first", first).select(F.explode(F.when(
            F.col("first"), F.array(F.lit(header.first()[0]), "value")).otherwise(F.array("value"))).alias("value"))
        header.unionAll(titled).write.mode("overwrite").option("lineSep", LINE_SEP).text(path)
        return
    # The header takes part in the sort: nothing else fixes the order in which partitions are put together.
    place = F.col(order_by) if order_by else F.lit(0)
    body = df.select(F.lit(1).alias("part"), place.alias("place"), csv_line(columns).alias("value"))
    title = header.select(F.lit(0).alias("part"), F.lit(None).cast(body.schema["place"].dataType).alias("place"), "value")
    lines = title.unionAll(body).repartition(1).sortWithinPartitions("part", "place").select("value")
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    staging_str = f"{path}.staging-{uuid.uuid4().hex}"
    staging = jvm.org.apache.hadoop.fs.Path(staging_str)
    lines.write.mode("overwrite").option("lineSep", LINE_SEP).text(staging_str)
    parts = [st.getPath() for st in fs.listStatus(staging) if st.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging_str}, found {len(parts)}")
    # Atomic replace: readers see the old export or the new one, never a half-written file.
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(parts[0], target, opts)
    fs.delete(staging, True)
