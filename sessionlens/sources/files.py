"""Writers of text exports: ordered single files and per-key files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import ensure_checkpoint_dir


def write_ordered_text(lines: DataFrame, order: list[str], path: str, line: str = "line") -> None:
    """Write ``line`` of every row, in ``order``, as one text file in ``path``.

    The sort runs in parallel and its result is checkpointed to the
    shared checkpoint folder, so the single writing task only streams the
    already ordered partitions one after another.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    ordered = lines.select(*order, line).orderBy(*order).checkpoint(eager=True)
    ordered.select(line).coalesce(1).write.mode("errorifexists").text(path)


def write_small_texts(spark, files: dict[str, str]) -> None:
    """Write a few short texts, each exactly as given, through the Hadoop
    FileSystem of the session (local disk, HDFS or an object store alike).

    Meant for reports of a few lines, such as one metric report per model
    run; large outputs belong in Spark's writers.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path, text in files.items():
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        out = fs.create(p, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
