"""CSV in the project's dialect.

UTF-8, comma-separated, a header row, fields holding a comma, quote or line
break enclosed in double quotes with inner quotes doubled. An absent field is
NULL and an empty quoted field is ''. No text is trimmed. Columns are matched by
header name, not by position.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import strict_double, strict_long
from ..schemas import TableSpec

# Text that never occurs in the data and stands for NULL while reading, so that
# an unquoted empty field reads as NULL and a quoted empty field as ''.
_NULL_MARK = "\u0000"

# Files whose first line is read at the same time.
HEADER_READERS = 16

_DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a DataFrame as CSV files in the project's dialect."""
    (df.write.mode(mode).options(**_DIALECT)
       .option("nullValue", "").option("emptyValue", '""').csv(path))
    return path


def _first_line(spark: SparkSession, file: str) -> str | None:
    """The first line of a file that isn't empty, unpacked by its name's ending as Spark's readers do."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    stream = path.getFileSystem(conf).open(path)
    try:
        unpacked = codec.createInputStream(stream) if codec else stream
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(unpacked, "UTF-8"))
        while (line := lines.readLine()) == "":
            pass
        return line
    finally:
        stream.close()


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """{first line: files that start with it}, reading only the start of each file, several files at a time."""
    files = sorted(spark.read.text(path).inputFiles())
    found: dict[str, list[str]] = {}
    with ThreadPoolExecutor(HEADER_READERS) as readers:
        for file, header in zip(files, readers.map(lambda file: _first_line(spark, file), files)):
            if header is not None:
                found.setdefault(header, []).append(unquote(file))
    return found


def read_csv_text(spark: SparkSession, path: str, spec: TableSpec, multiline: bool = True) -> DataFrame:
    """Raw fields as text, columns of ``spec`` picked by each file's own header.

    ``multiline`` allows quoted line breaks; it stops a file from being split
    between tasks, so leave it off for large all-numeric files.
    """
    tables = [_read_alike(spark, files, spec, multiline) for files in files_by_header(spark, path).values()]
    if not tables:
        raise ValueError(f"{spec.name}: no CSV file in {path} has a header")
    return reduce(DataFrame.unionByName, tables)


def _read_alike(spark: SparkSession, files: list[str], spec: TableSpec, multiline: bool) -> DataFrame:
    """Files that share one header, read with it."""
    names = spark.read.options(**_DIALECT).csv(files[0]).columns
    missing = [c for c in spec.required if c not in names]
    if missing:
        raise ValueError(f"{spec.name}: {files[0]} lacks required columns {missing}")
    text_schema = ", ".join(f"`{n}` string" for n in names)
    raw = (spark.read.options(**_DIALECT).option("nullValue", _NULL_MARK)
           .option("multiLine", str(multiline).lower()).option("mode", "PERMISSIVE")
           .schema(text_schema).csv(files))
    return raw.select(*[(F.col(f"`{c}`") if c in names else F.lit(None).cast("string")).alias(c)
                        for c in spec.columns])


def cast_to_spec(raw: DataFrame, spec: TableSpec, flag: str | None = None) -> DataFrame:
    """Cast text fields to the spec's types strictly (invalid text becomes NULL).

    With ``flag``, add a boolean column that is true where a present text field
    failed its cast, so a validation pass can reject the batch.
    """
    out, failed = [], []
    for field in spec.schema.fields:
        raw_col = F.col(field.name)
        kind = field.dataType.simpleString()
        if kind == "bigint":
            c = strict_long(raw_col)
        elif kind == "double":
            c = strict_double(raw_col)
        else:
            c = raw_col
        if kind in ("bigint", "double"):
            failed.append(raw_col.isNotNull() & c.isNull())
        out.append(c.alias(field.name))
    if flag:
        any_failed = F.lit(False)
        for f in failed:
            any_failed = any_failed | f
        out.append(any_failed.alias(flag))
    return raw.select(*out)


def read_csv(spark: SparkSession, path: str, spec: TableSpec, multiline: bool = True,
             flag: str | None = None) -> DataFrame:
    """Read CSV files into the spec's fixed schema, matching columns by header name."""
    return cast_to_spec(read_csv_text(spark, path, spec, multiline), spec, flag)
