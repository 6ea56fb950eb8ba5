"""Quality rules: drop documents whose form is far from what is usual for their kind.

Fixed rules reject very short texts and texts that mostly repeat themselves.  The
other limits adapt: for each language and source, a mergeable quantile sketch of
every measure gives its median and lower quantiles, and a document fails when a
measure lies far above them.  The distance is taken from the lower half, so junk of
up to half of a group does not shift the limit.

A small group says little about what is usual, and a whole source may be junk.  So a
source's limit is drawn towards that of its language, and a language's towards that
of all documents, the more so the fewer documents it has, and exceeds it by a
bounded amount at most.

Everything is DataFrame expressions.  A document's own measures need no shuffle,
and the sketches are merged before the shuffle, so a source holding a third of all
rows costs one small row per task.

Odd rows: a missing text has no words; missing languages or sources form groups of
their own; repeated rows are judged alike; other columns are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestar.llm.common import stored

#: Blank characters between words: space, and tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
#: Words in repeated three-word windows, in hundredths of all words.
MOST_REPEATED = 50
#: Measures with adaptive limits, and the room that every limit leaves at least.
ROOM = {"symbol_share": 0.05, "capital_share": 0.3, "repeated_line_share": 0.3}
#: How many times the distance from the 5th hundredth to the median a measure may lie above the median.
REACH = 4.0
#: How many documents of its own a group needs for its limit to count as much as the wider group's.
FEW = 20
#: How far a group's limit may lie above the wider group's.
LIFT = {"symbol_share": 0.1, "capital_share": 0.3, "repeated_line_share": 0.3}

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(windows: Column, ordered: Column) -> Column:
    """Number of words inside windows that occur more than once.

    ``ordered`` holds the windows with their positions, sorted, or NULL where
    all differ.
    """

    def repeated(entry: Column, at: Column) -> Column:
        same = [F.get(ordered, at + step)["window"] == entry["window"] for step in (-1, 1)]
        return F.coalesce(same[0], F.lit(False)) | F.coalesce(same[1], F.lit(False))

    starts = F.transform(F.filter(ordered, repeated), lambda entry: entry["at"])
    words = F.array_distinct(F.flatten(F.transform(starts, lambda at: F.array(at, at + 1, at + 2))))
    return F.when(ordered.isNull(), F.lit(0)).otherwise(F.size(words))


def measured(documents: DataFrame, carried: list[str]) -> DataFrame:
    """One row per document: ``document`` (its ``carried`` columns), its language and source,
    and the measures of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        F.struct(*carried).alias("document"),
        F.struct("lang", "source").alias("kind"),
        F.filter(F.split(text, BLANKS), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).alias("n_capitals"),
    )
    words = F.col("words")
    rows = rows.withColumn(
        "windows",
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
            lambda w, at: F.concat_ws(" ", w, F.get(words, at + 1), F.get(words, at + 2)),
        ),
    )
    windows = F.col("windows")
    rows = rows.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            F.sort_array(F.transform(windows, lambda w, at: F.struct(w.alias("window"), at.alias("at")))),
        ),
    )
    count = lambda column: column.cast("long")
    return rows.select(
        "document",
        "kind.lang",
        "kind.source",
        count(F.size("words")).alias("n_words"),
        count(F.length(F.array_join("words", ""))).alias("word_chars"),
        count(F.col("n_symbols")).alias("n_symbols"),
        count(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        count(_repeated_words(windows, F.col("ordered"))).alias("n_repeat_words"),
        count(F.size("lines")).alias("n_lines"),
        count(F.col("n_capitals")).alias("n_capitals"),
    )


def _with_shares(rows: DataFrame) -> DataFrame:
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return rows.withColumns(
        {
            "symbol_share": share("n_symbols", "word_chars"),
            "capital_share": share("n_capitals", "word_chars"),
            "repeated_line_share": share("n_dup_lines", "n_lines"),
        }
    )


def _own_limits(sketches: DataFrame, prefix: str) -> DataFrame:
    """Each group's number of documents and limits, as its own sketches give them."""

    def limit(measure: str) -> Column:
        median = F.kll_sketch_get_quantile_double(measure, F.lit(0.5))
        low = F.kll_sketch_get_quantile_double(measure, F.lit(0.05))
        return (median + F.greatest(F.lit(ROOM[measure]), REACH * (median - low))).alias(f"{prefix}_{measure}")

    groups = [c for c in sketches.columns if c not in ROOM]
    n = F.kll_sketch_get_n_double(next(iter(ROOM))).alias(f"{prefix}_n")
    return sketches.select(*groups, n, *[limit(m) for m in ROOM])


def _drawn(n: Column, own: Column, wider: Column, measure: str) -> Column:
    """A group's limit, drawn towards the wider group's."""
    return F.least((n * own + FEW * wider) / (n + FEW), wider + LIFT[measure])


def limits(rows: DataFrame) -> DataFrame:
    """The highest accepted value of each adaptive measure, by language and source."""
    by_source = stored(
        rows.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(m).alias(m) for m in ROOM]), "measure-sketches"
    )
    merged = [F.kll_merge_agg_double(m).alias(m) for m in ROOM]
    by_lang = _own_limits(by_source.groupBy(F.col("lang").alias("of_lang")).agg(*merged), "lang")
    groups = _own_limits(by_source, "source").join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
    groups = groups.crossJoin(F.broadcast(_own_limits(by_source.agg(*merged), "all")))

    def limit(measure: str) -> Column:
        of_lang = _drawn(F.col("lang_n"), F.col(f"lang_{measure}"), F.col(f"all_{measure}"), measure)
        return _drawn(F.col("source_n"), F.col(f"source_{measure}"), of_lang, measure).alias(f"most_{measure}")

    return groups.select("of_lang", F.col("source").alias("of_source"), *[limit(m) for m in ROOM])


def judged(documents: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """One row per document: ``document``, its measures, ``base_failed`` and ``kept``.

    ``document`` holds the columns named in ``carried``, or all.  The measures are
    stored once; the limits and the verdicts both read them.  The limits are stored too,
    so that their size is known before the join: texts are shuffled only where there are
    too many sources to broadcast.
    """
    rows = _with_shares(stored(measured(documents, carried or documents.columns), "document-measures"))
    of_kind = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    usual = F.lit(True)
    for measure in ROOM:
        usual = usual & (F.col(measure) <= F.col(f"most_{measure}"))
    return rows.join(stored(limits(rows), "limits"), of_kind, "left").select(
        "document", *MEASURES, base_failed.alias("base_failed"), (~base_failed & F.coalesce(usual, F.lit(True))).alias("kept")
    )
