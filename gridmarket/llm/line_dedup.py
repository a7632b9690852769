"""Remove runs of lines that have occurred earlier in the corpus, with native expressions only.

Every window of consecutive lines is fingerprinted, and an aggregate finds each fingerprint's first
place. Only these first places travel back to their documents, which then know that all their other
windows are repeats. A window shared by a third of the corpus thus shrinks to a row per task before
the shuffle and is never joined on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from gridmarket.llm.corpus import pack_keyed_rows, select_keyed_texts, bind_once
from gridmarket.llm.skew import hint_build_side, estimate_source_bytes

WINDOW_LINES = 3


def dedup_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Per row: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed_lines``, ``removed``.

    A line goes if it lies in ``window`` consecutive lines that also occur earlier, in a document
    with a lower id or higher up in its own. ``removed`` lists the merged stretches (start, end),
    counting lines from 0 and leaving out the end. Lines are compared without carriage returns and
    outer spaces, and a window of nothing but blank lines is never a repeat.

    Null and empty texts have no lines; they and all texts shorter than a window stay as they are.
    Work is linear in a text's length. Repeated rows and null or shared ids follow
    ``corpus.document_key``. Other columns are ignored, and no rows give none.
    """
    text = col("row.text").cast("string")
    n_removed = aggregate(
        "removed", lit(0), lambda total, run: total + run.end - run.start
    )
    return _with_removed_ranges(docs.select("doc_id", "text"), window).select(
        "row.doc_id",
        _get_remaining_lines(text, col("removed")).alias("text"),
        when(text != "", size(split(text, "\n")))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        n_removed.cast("long").alias("n_removed_lines"),
        "removed",
    )


def strip_repeated_lines(
    docs: DataFrame, window: int = WINDOW_LINES, min_remaining: float = 0.0
) -> DataFrame:
    """``docs`` with the texts of ``dedup_lines``, less the documents of which too little is left.

    That is only white space, or less than the share ``min_remaining`` of their characters. All
    other columns are kept unchanged, whatever their names. Texts that were blank or null stay.
    """
    whole = col("row.text").cast("string")

    def is_enough(text: Column) -> Column:
        has_substance = (length(text) >= min_remaining * length(whole)) & text.rlike(
            r"\S"
        )
        return (size("removed") == 0) | has_substance

    worth_keeping = F.filter(
        array(_get_remaining_lines(whole, col("removed"))), is_enough
    )
    return (
        _with_removed_ranges(docs, window)
        .select("row", explode(worth_keeping).alias("text"))
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def _with_removed_ranges(docs: DataFrame, window: int) -> DataFrame:
    """Each packed ``row`` with the stretches of lines that are ``removed`` from it."""
    if window < 1:
        raise ValueError(f"a window needs at least one line, not {window}")
    places = (
        select_keyed_texts(docs)
        .select("doc", inline(_build_line_windows(col("text"), window)))
        .select(
            xxhash64("lines").alias("high"),
            xxhash64(lit(1), "lines").alias("low"),
            struct("doc", "start").alias("place"),
        )
    )
    firsts = (
        places.groupBy("high", "low")
        .agg(F.min("place").alias("first"))
        .select("first.*")
        .repartition("doc")
        .groupBy("doc")
        .agg(collect_list("start").alias("firsts"))
    )
    starts = _build_line_windows(col("row.text").cast("string"), window).getField(
        "start"
    )
    repeats = array_except(starts, coalesce("firsts", array().cast("array<int>")))
    return (
        pack_keyed_rows(docs)
        .join(hint_build_side(firsts, estimate_source_bytes(docs)), "doc", "left")
        .select(
            "row",
            bind_once(repeats, lambda later: _merged(later, window)).alias("removed"),
        )
    )


def _build_line_windows(text: Column, window: int) -> Column:
    """The ``start`` and trimmed ``lines`` of each window that is not all blank."""

    def of_lines(lines: Column) -> Column:
        every = transform(
            lines,
            lambda _, start: struct(
                start.alias("start"), F.slice(lines, start + 1, window).alias("lines")
            ),
        )
        return F.filter(
            every,
            lambda found: (size(found.lines) == window)
            & (array_max(found.lines) != ""),
        )

    plain = replace(coalesce(text, lit("")), lit("\r"), lit(""))
    return bind_once(transform(split(plain, "\n"), lambda line: trim(line)), of_lines)


def _merged(starts: Column, window: int) -> Column:
    """Merge the windows at these ascending starts wherever they overlap or touch."""
    opens = F.filter(
        starts, lambda at, i: coalesce(at > get(starts, i - 1) + window, lit(True))
    )
    closes = F.filter(
        starts, lambda at, i: coalesce(get(starts, i + 1) > at + window, lit(True))
    )
    return zip_with(
        opens,
        closes,
        lambda first, last: struct(first.alias("start"), (last + window).alias("end")),
    )


def _get_remaining_lines(text: Column, removed: Column) -> Column:
    """The lines before, between and after the removed stretches."""

    def of_lines(lines: Column) -> Column:
        between = zip_with(
            array_prepend(removed.getField("end"), 0),
            array_append(removed.getField("start"), size(lines)),
            lambda start, end: F.slice(lines, start + 1, end - start),
        )
        return array_join(flatten(between), "\n")

    return when(size(removed) > 0, bind_once(split(text, "\n"), of_lines)).otherwise(
        text
    )
