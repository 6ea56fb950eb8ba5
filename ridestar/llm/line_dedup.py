"""Line dedup: remove boilerplate lines that many sites share.

A line is boilerplate when it stands on at least ``min_sites`` different sites
(license notes, menus, shared footers).  The spread is estimated with one
HyperLogLog sketch per line hash; sketches merge before and after the shuffle, so
a line on a third of all pages costs one small row per task.  Lines whose estimate
lies near the threshold get an exact count of distinct sites.  Menu entries are
short, but so are ordinary lines that different authors write by chance; a line of
fewer than ``min_words`` words therefore needs ``SHORT_LINE_FACTOR`` times as many sites.

Copies of whole documents also share their lines across sites, and removing those
would leave nothing of the text in any copy.  So where widespread lines make up more
than ``most_share`` of a document, only those go that also stand on enough
sites in documents with mostly text of their own.  A short page loses its long
footer; a copy keeps its body even if a line of it was edited, and is the business
of near-duplicate removal.  No document is emptied.

Odd rows: lines are compared without surrounding blanks; blank lines never count as
boilerplate; a missing text has no lines and stays missing; documents without a site
share one unnamed site; repeated rows and repeated ids change nothing, since spread
counts sites; other columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestar.llm.common import stored

MIN_SITES = 10
MIN_WORDS = 3
SHORT_LINE_FACTOR = 2
MOST_SHARE = 0.5
#: log2 of the sketches' registers, and five times their relative standard error.
SKETCH_BITS = 10
MARGIN = 5 * 1.04 / 2 ** (SKETCH_BITS / 2)


def line_key(line: Column) -> Column:
    """Hash by which lines are compared."""
    return F.xxhash64(F.btrim(line))


def _row_key() -> Column:
    """Tells rows apart; rows that share it are alike in all that matters here."""
    return F.xxhash64("doc_id", "source", "text")


def _lines(documents: DataFrame, min_sites: int, min_words: int) -> DataFrame:
    """Each distinct line of each document that is not blank: its key, its length and the sites it
    ``needs`` to be widespread, and the document's row key, site and length of all such lines."""
    lines = F.array_distinct(
        F.filter(F.transform(F.split("text", "\n"), lambda line: F.btrim(line)), lambda line: line.rlike(r"\S"))
    )
    short = F.size(F.split("text", r"\s+")) < min_words
    rows = documents.select(_row_key().alias("row"), F.coalesce("source", F.lit("")).alias("site"), lines.alias("lines"))
    return rows.select(
        "row", "site", F.length(F.array_join("lines", "")).alias("n_chars"), F.explode("lines").alias("text")
    ).select(
        "row",
        "site",
        "n_chars",
        line_key(F.col("text")).alias("line"),
        F.length("text").alias("length"),
        F.when(short, SHORT_LINE_FACTOR * min_sites).otherwise(min_sites).alias("needs"),
    )


def widespread_lines(documents: DataFrame, min_sites: int = MIN_SITES, min_words: int = MIN_WORDS) -> DataFrame:
    """Keys of the lines that stand on as many sites as they need (column ``line``)."""
    lines = _lines(documents, min_sites, min_words)
    needs = F.col("needs")
    spread = stored(
        lines.groupBy("line", "needs")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
        .where(F.col("sites") >= needs * (1 - MARGIN) - 1),
        "line-spread",
    )
    near = spread.where(F.col("sites") <= needs * (1 + MARGIN) + 1).select("line")
    exact = (
        lines.join(near, "line", "left_semi")
        .groupBy("line", "needs", "site")
        .agg(F.lit(1).alias("one"))
        .groupBy("line", "needs")
        .agg(F.count("*").alias("sites"))
        .where(F.col("sites") >= needs)
    )
    sure = spread.where(F.col("sites") > needs * (1 + MARGIN) + 1)
    return sure.select("line").unionByName(exact.select("line"))


def _removable(lines: DataFrame, widespread: DataFrame, most_share: float) -> DataFrame:
    """The widespread lines (``removable``) that each document (``of_row``) can do without."""
    shared = stored(
        lines.join(widespread, "line", "left_semi")
        .groupBy("row")
        .agg(
            F.first("site").alias("site"),
            F.first("n_chars").alias("n_chars"),
            F.collect_set(F.struct("line", "length", "needs")).alias("shared"),
        )
        .select(
            "row",
            "site",
            "shared",
            (F.aggregate("shared.length", F.lit(0), lambda a, b: a + b) <= most_share * F.col("n_chars")).alias("own"),
        ),
        "shared-lines",
    )
    beside_own_text = (
        shared.where("own")
        .select("site", F.explode("shared").alias("line"))
        .select("site", "line.line", "line.needs")
        .distinct()
        .groupBy("line", "needs")
        .agg(F.count("*").alias("sites"))
        .where(F.col("sites") >= F.col("needs"))
    )
    from_others = (
        shared.where("not own")
        .select("row", F.explode("shared.line").alias("line"))
        .join(beside_own_text, "line", "left_semi")
        .groupBy("row")
        .agg(F.collect_set("line").alias("lines"))
    )
    return shared.where("own").select("row", F.col("shared.line").alias("lines")).unionByName(from_others).toDF("of_row", "removable")


def remove_widespread_lines(
    documents: DataFrame, min_sites: int = MIN_SITES, min_words: int = MIN_WORDS, most_share: float = MOST_SHARE
) -> DataFrame:
    """One row per document: ``document`` (all its columns, less the boilerplate lines),
    ``n_lines`` and ``n_removed``."""
    widespread = stored(widespread_lines(documents, min_sites, min_words), "widespread-lines")
    removable = _removable(_lines(documents, min_sites, min_words), widespread, most_share)
    rows = documents.select(F.struct("*").alias("document"), _row_key().alias("row"))
    # A row per page with boilerplate grows with the corpus, so it must not be broadcast through the driver,
    # which Spark would do while the compressed files look small.
    rows = rows.join(removable.hint("merge"), F.col("row") == F.col("of_row"), "left")
    lines = F.split("document.text", "\n")
    rest = F.when(
        F.col("removable").isNotNull(),
        F.filter(lines, lambda line: ~F.array_contains("removable", line_key(line))),
    )
    rows = rows.select("document", lines.alias("lines"), rest.alias("rest"))
    cut = F.coalesce(F.exists("rest", lambda line: line.rlike(r"\S")), F.lit(False))
    return rows.select(
        F.col("document").withField("text", F.when(cut, F.array_join("rest", "\n")).otherwise(F.col("document.text"))).alias("document"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.when(cut, F.size("lines") - F.size("rest")).otherwise(0).cast("long").alias("n_removed"),
    )
