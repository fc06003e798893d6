"""Delete lines that repeat earlier ones, in runs or alone.

Long runs are found by winnowing over line hashes. Of every ``WINDOW_LINES``
consecutive lines the one with the least hash is a fingerprint, so two texts
that share a run of this length share a fingerprint in it. Fingerprints that
occur more than once are joined with their earliest place. From there a match
extends both ways, up to the next fingerprint: each line is compared with the
one at the same distance from the earlier place. Lines that equal it go.

What is left are short repeats and those whose fingerprint first occurred in
another context. These lines are grouped, and all but the first of each go. So
every later repeat of a line that is not blank is deleted, however it is found.
With ``run_lines`` above 1, only runs of so many lines count as repeats, and
shorter ones stay.

Earlier means a smaller document id, then an earlier line; the first occurrence
stays. Lines are compared by 128 bits of hash. Blank lines are not compared:
inside a run of several lines they go with it, elsewhere they stay. Null texts are left alone. Rows that repeat both
id and text count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Runs of so many lines that are not blank are sure to share a fingerprint.
WINDOW_LINES = 3
#: Repeated runs of fewer lines stay.
RUN_LINES = 1


def _lines(text: str) -> Column:
    """The lines that are not blank: two hashes, place among them (``n``), and line number (``at``)."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(
        F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"), i.alias("at"), (F.trim(line) == "").alias("blank")))
    return F.transform(F.filter(lines, lambda x: ~x["blank"]), lambda x, n: F.struct(x["a"].alias("a"), n.alias("n"), x["b"].alias("b"), x["at"].alias("at")))


def _later_repeats(lines: DataFrame) -> DataFrame:
    """Rows of ``lines`` (``id, key, n, a, b``) whose hashes occurred earlier, with the earliest place as ``first``."""
    first = lines.groupBy("a", "b").agg(F.min(F.struct("id", "key", "n")).alias("first"), F.count("*").alias("times")).where("times > 1")
    return lines.join(first, ["a", "b"]).where(F.struct("id", "key", "n") > F.col("first"))


def winnowed_repeats(hashed: DataFrame, run_lines: int = RUN_LINES, window_lines: int = WINDOW_LINES) -> DataFrame:
    """``key, n``: from line ``n`` on, ``run_lines`` lines repeat earlier ones around a shared fingerprint.

    ``hashed`` has one row per document: ``id, key`` and its ``lines``.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size("lines") - window_lines + 1, F.lit(1)))
    least = F.array_distinct(F.transform(starts, lambda i: F.array_min(F.slice("lines", i, window_lines))))
    prints = hashed.where(F.size("lines") > 0).select("id", "key", F.explode(least).alias("x")).select("id", "key", "x.n", "x.a", "x.b")
    anchor = F.struct("n", F.col("first.key").alias("of"), (F.col("first.n") - F.col("n")).alias("shift"))
    anchors = _later_repeats(prints).groupBy("key").agg(F.array_sort(F.collect_set(anchor)).alias("anchors"))
    # Each match reaches from the fingerprint before it to the one after it.
    places = F.transform("anchors", lambda x: x["n"])
    before = F.concat(F.array(F.lit(-1)), places)
    after = F.concat(F.slice(places, 2, F.size(places)), F.array(F.size("lines")))
    reach = hashed.select("key", "lines").join(anchors, "key").select("key", "lines", F.arrays_zip(
        F.col("anchors").alias("x"), before.alias("low"), after.alias("high")).alias("reach"))
    near = F.transform(F.filter("reach", lambda r: r["x"].isNotNull()), lambda r: F.struct(
        r["x"]["of"].alias("of"), r["x"]["shift"].alias("shift"), F.slice("lines", r["low"] + 2, r["high"] - r["low"] - 1).alias("lines")))
    compared = (reach.select("key", F.explode(near).alias("r")).select("key", "r.of", "r.shift", F.explode("r.lines").alias("x"))
                .select("key", "x.n", "of", (F.col("x.n") + F.col("shift")).alias("of_n"), "x.a", "x.b"))
    earlier = (hashed.select(F.col("key").alias("of"), F.explode("lines").alias("x"))
               .groupBy("of", F.col("x.n").alias("of_n"), F.col("x.a").alias("a"), F.col("x.b").alias("b")).agg(F.lit(True).alias("there")))
    equal = compared.join(earlier, ["of", "of_n", "a", "b"], "left_semi").select("key", "n", "of", "of_n").distinct()
    if run_lines > 1:
        match = Window.partitionBy("key", "of", F.col("of_n") - F.col("n")).orderBy("n")
        equal = equal.withColumn("end", F.lead("n", run_lines - 1).over(match)).where(F.col("end") == F.col("n") + run_lines - 1)
    return equal.select("key", "n").distinct()


def _windows(hashed: DataFrame, run_lines: int) -> DataFrame:
    """One row per ``run_lines`` consecutive lines: hashes, place ``n``, and first and last line number."""
    if run_lines == 1:
        return hashed.select("id", "key", F.explode("lines").alias("x")).select("id", "key", "x.n", "x.a", "x.b", F.col("x.at").alias("start"), F.col("x.at").alias("end"))
    starts = F.when(F.size("lines") >= run_lines, F.sequence(F.lit(1), F.size("lines") - run_lines + 1))
    runs = F.transform(starts, lambda i: F.slice("lines", i, run_lines))
    return hashed.select("id", "key", F.explode(runs).alias("x")).select(
        "id", "key", F.col("x")[0]["n"].alias("n"), F.xxhash64("x.a").alias("a"), F.xxhash64("x.b").alias("b"),
        F.col("x")[0]["at"].alias("start"), F.col("x")[run_lines - 1]["at"].alias("end"))


def repeated_runs(docs: DataFrame, run_lines: int = RUN_LINES) -> DataFrame:
    """``key, runs``: the sorted line spans (first and last line) that repeat earlier ones.

    ``docs`` has the columns ``id``, ``key`` (unique per id and text) and ``text``.
    """
    hashed = docs.where("text IS NOT NULL").select("id", "key", _lines("text").alias("lines"))
    found, windows = winnowed_repeats(hashed, run_lines), _windows(hashed, run_lines)
    columns = ["key", "start", "end"]
    alone = _later_repeats(windows.join(found, ["key", "n"], "left_anti")).select(columns)
    gone = windows.join(found, ["key", "n"], "left_semi").select(columns).unionByName(alone).distinct()
    in_order = Window.partitionBy("key").orderBy("start")
    apart = F.col("start") > F.coalesce(F.lag("end").over(in_order), F.lit(-1)) + 1
    runs = gone.withColumn("run", apart.cast("int")).withColumn("run", F.sum("run").over(in_order))
    return (runs.groupBy("key", "run").agg(F.min("start").alias("first"), F.max("end").alias("last"))
            .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs")))


def delete_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         run_lines: int = RUN_LINES) -> DataFrame:
    """``docs`` with ``text_col`` lacking its repeated runs, plus ``n_lines`` and ``n_deleted``.

    All other columns stay. A text that loses all its lines becomes empty.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    runs = repeated_runs(docs.select(F.col(id_col).alias("id"), key.alias("key"), F.col(text_col).alias("text")), run_lines)
    names = [c for c in docs.columns if c not in ("n_lines", "n_deleted")]
    marked = docs.select(*names, key.alias("_key")).join(runs.select(F.col("key").alias("_key"), F.col("runs").alias("_runs")), "_key", "left")
    lines = F.split(text_col, "\n")
    n_lines = F.coalesce(F.size(F.when(F.col(text_col).isNotNull(), lines)), F.lit(0))
    deleted = F.aggregate("_runs", F.lit(0), lambda total, run: total + run["last"] - run["first"] + 1)
    # What stays lies between the end of one run and the start of the next.
    from_line = F.concat(F.array(F.lit(0)), F.transform("_runs", lambda run: run["last"] + 1))
    to_line = F.concat(F.transform("_runs", lambda run: run["first"]), F.array(F.size("_lines")))
    kept = F.flatten(F.zip_with(from_line, to_line, lambda a, b: F.slice(F.col("_lines"), a + 1, b - a)))
    out = marked.withColumn("n_lines", F.greatest(n_lines, F.lit(0))).withColumn(
        "n_deleted", F.coalesce(deleted, F.lit(0))).withColumn("_lines", F.when(F.col("_runs").isNotNull(), lines))
    text = F.when(F.col("_runs").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return out.withColumn(text_col, text).select(*names, "n_lines", "n_deleted")
