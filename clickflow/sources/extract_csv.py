"""The stored CSV event extract: ``<root>/brand=…/…/day=…/<file>.csv`` with a header line.

Fields are comma-separated and may be double-quoted with inner quotes doubled; an empty
field, quoted or not, is null.  Values keep their case and edge spaces.  The folder keys are
declared as strings in the read schema, so partition discovery keeps ``month=02`` as ``'02'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.schemas import EVENT_COLUMNS, EVENT_EXTRACT, with_keys
from clickflow.sources.sinks import CSV, CSV_READ_OPTIONS, read_partitioned

EXTRACT_SCHEMA = with_keys(EVENT_EXTRACT)


def read_extract(spark: SparkSession, root: str, header: bool = True, multi_line: bool = False) -> DataFrame:
    """Rows of the stored extract: folder keys, ``device_id``, raw ``event_time``, ``country``.

    With ``header=False`` each file's header line comes back as a data row, as a reader
    that does not know about headers would see it.  Files are read line by line, so they split
    across tasks and a line with an open quote spoils only itself; ``multi_line`` is for files
    whose quoted values hold line breaks.
    """
    if header:
        df = read_partitioned(spark, root, EXTRACT_SCHEMA, CSV, multi_line)
    else:
        options = {**CSV_READ_OPTIONS, "header": "false", "multiLine": str(multi_line).lower()}
        df = spark.read.schema(EXTRACT_SCHEMA).options(**options).csv(root)
        df = df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in EVENT_COLUMNS})
    return df.select(*[F.col(k) for k in ("brand", "tracker", "channel", "year", "month", "day")], *EVENT_COLUMNS)
