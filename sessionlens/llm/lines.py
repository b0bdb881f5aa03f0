"""Lines that many documents share, such as licences and page furniture.

Line hashes are kept in sorted runs.  A new batch of documents is merged with the runs:
hashes that no run has form a run of their own, and runs of about equal size are merged,
so a hash is rewritten a logarithmic number of times.  Runs are bucketed by hash, one
bucket for each shuffle partition, so merging them moves no rows between tasks.

Everything is an expression or a join of Spark's own; no row leaves the JVM.
"""

from __future__ import annotations

import string
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.texts import set_aside, stored
from sessionlens.session import work_dir

#: Lines that more than this share of all lines repeats are joined by broadcast: as many as its inverse at most.
HOT_SHARE = 1e-4
#: White space at the ends of lines.
SPACE = " \t\n\x0b\x0c\r"


def line_hashes(text: Column, shortest: int) -> Column:
    """A hash per line, null for those of under ``shortest`` code points.  Outer white space and
    the case of A-Z don't count.  Null texts have one empty line."""

    def hashed(line: Column) -> Column:
        line = F.btrim(line, F.lit(SPACE))
        plain = F.octet_length(line) == F.char_length(line)
        lower = F.when(plain, F.lower(line)).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))
        return F.when(F.char_length(line) >= shortest, F.xxhash64(lower))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), hashed)


@dataclass
class LineRuns:
    """Which lines the batches so far hold: (line, docs, newest), with the hash, the number
    of documents and the largest document id."""

    levels: list[tuple[int, DataFrame]] = field(default_factory=list)
    repeats: list[DataFrame] = field(default_factory=list)
    tables: list[str] = field(default_factory=list)

    def _run(self, rows: DataFrame) -> DataFrame:
        """Store rows as a run: sorted, one file per bucket, outside the warehouse."""
        spark, name = rows.sparkSession, f"line_run_{uuid.uuid4().hex}"
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows.write.bucketBy(buckets, "line").sortBy("line").option("path", work_dir(spark, "line-run")).saveAsTable(name)
        self.tables.append(name)
        return spark.table(name)

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of (line, id), with one row per document and line."""
        batch = self._run(lines.groupBy("line").agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("newest")))
        new = batch
        for _, level in self.levels:
            new = new.join(level, "line", "left_anti")
        if self.levels:
            new = self._run(new)
            self.repeats.append(batch.join(new, "line", "left_anti"))
        self.levels.append((new.count(), new))
        while len(self.levels) > 1 and self.levels[-2][0] <= 2 * self.levels[-1][0]:
            (n, a), (m, b) = self.levels[-2:]
            merged = a.alias("a").join(b.alias("b"), "line", "full").select(
                "line", F.coalesce("a.docs", "b.docs").alias("docs"), F.coalesce("a.newest", "b.newest").alias("newest"))
            self.levels[-2:] = [(n + m, self._run(merged))]

    def common(self, least: int) -> DataFrame:
        """The lines that at least ``least`` documents hold."""
        runs = [level for _, level in self.levels]
        if self.repeats:
            again = stored(reduce(DataFrame.union, self.repeats).groupBy("line").agg(
                F.sum("docs").alias("more"), F.max("newest").alias("newer")), "line-repeats")
            runs = [run.join(again, "line", "left").select(
                "line", (F.col("docs") + F.coalesce("more", F.lit(0))).alias("docs"), F.greatest("newest", "newer").alias("newest"))
                for run in runs]
        return reduce(DataFrame.union, runs).where(F.col("docs") >= least)

    def forget(self) -> None:
        """Take the runs' names out of the catalogue; what was read from them must be stored by then."""
        for name in self.tables:
            self.levels[0][1].sparkSession.sql(f"drop table if exists {name}")


def without_common_lines(docs: DataFrame, least: int = 3, shortest: int = 20, batches: int = 4,
                         id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop lines that at least ``least`` documents hold from all but the document with the largest id.

    Lines are compared as ``line_hashes`` describes, by 64-bit hashes; shorter ones than
    ``shortest`` stay.  A document that repeats a line loses or keeps all its copies.  The
    columns stay as they are but for the text, and ``n_lines`` (before) and ``n_dropped`` are
    added, replacing columns of these names.  Null texts become empty.  Rows that share an id
    are documents of their own, but all keep a line whose largest id they have; a null id
    counts as smaller than any.  The documents are taken in as that many ``batches``.
    """
    docs, given = set_aside(docs)
    id, text = given[id], given[text]
    given = {old: new for old, new in given.items() if old not in ("n_lines", "n_dropped")}
    # A text's own hash keeps rows with a shared id apart.
    key = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    path = work_dir(docs.sparkSession, "line-hashes")
    docs.select(F.col(id).alias("id"), key.alias("key"), line_hashes(F.col(text), shortest).alias("lines"),
                F.pmod(F.xxhash64(id), F.lit(batches)).alias("batch")).write.partitionBy("batch").parquet(path)
    hashes = docs.sparkSession.read.schema(f"id {docs.schema[id].dataType.simpleString()}, key long, lines array<long>, batch int").parquet(path)

    runs = LineRuns()
    for batch in range(batches):
        part = hashes.where(F.col("batch") == batch)
        runs.add(part.select("id", F.explode(F.array_distinct("lines")).alias("line")).where("line is not null"))
    common = stored(runs.common(least), "common-lines")
    runs.forget()

    total = hashes.agg(F.sum(F.size("lines"))).first()[0] or 0
    hot = F.col("docs") > total * HOT_SHARE
    lines = hashes.select("id", "key", F.posexplode("lines").alias("at", "line")).where("line is not null")
    lines = lines.join(F.broadcast(common.where(hot)), "line", "left")
    dropped = (lines.where("docs is not null")
               .unionByName(lines.where("docs is null").drop("docs", "newest").join(common.where(~hot), "line"))
               .where(~F.col("id").eqNullSafe(F.col("newest"))))
    places = dropped.groupBy("id", "key").agg(F.collect_set("at").alias("dropped"))

    joined = docs.withColumn("own_key", key).join(places, F.col(id).eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("key")), "left")
    whole = F.coalesce(F.col(text), F.lit(""))

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # Bound as a lambda's argument, the lines are split once and not once per kept line.
    cut = F.transform(F.array(F.split(whole, "\n")), rest)[0]
    new = {text: F.when(F.col("dropped").isNull(), whole).otherwise(cut),
           "n_lines": F.size(F.split(whole, "\n")).cast("long"), "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long")}
    return joined.withColumns(new).select(*[F.col(new).alias(old) for old, new in given.items()], "n_lines", "n_dropped")
