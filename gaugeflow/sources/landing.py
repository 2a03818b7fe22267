"""Landing a table as a folder of files, for replaying stored history through a stream."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame

#: Rows of a landed file, the fewest files (so that a short history still takes several micro-batches)
#: and the most files of a micro-batch.
FILE_ROWS, LEAST_FILES, BATCH_FILES = 250_000, 4, 64


def land_files(df: DataFrame, folder: str, order_col: str) -> int:
    """Write ``df`` to the new ``folder`` as Parquet files of consecutive ``order_col`` ranges.

    A file stream takes files by modification time, so the files get times in the order of their
    ranges. Returns how many files a micro-batch should take (``maxFilesPerTrigger``).
    """
    files = max(LEAST_FILES, df.count() // FILE_ROWS)
    df.repartitionByRange(files, order_col).sortWithinPartitions(order_col).write.parquet(folder)
    spark = df.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # Spark names the files part-00000, part-00001, ... in the order of the ranges.
    parts = sorted((s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith("part-")), key=lambda p: p.getName())
    now = int(time.time())
    for age, part in enumerate(reversed(parts)):
        fs.setTimes(part, (now - age) * 1000, -1)
    return max(1, min(BATCH_FILES, files // LEAST_FILES))
