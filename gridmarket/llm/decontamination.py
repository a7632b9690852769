"""Find benchmark items inside documents by MinHash containment, with native expressions only.

An item is a sliver of a long document, so their Jaccard similarity says nothing. What counts is
containment: the share of the item's shingles that the document has. The share of the item's
minimum hashes that it has estimates just that (Broder, 1997).

Items are partitioned by size, in powers of two, and each partition is tuned to its upper bound
(Zhu et al., "LSH Ensemble", 2016): it keeps so many minima of an item that a containing document
cannot lack them all. A document is sketched only for the partitions that it is large enough to
hold, by its hashes up to their highest minimum, and a Bloom filter of the minima thins these out
before any join. Candidates are verified on the shingles' words.

An item with fewer words than a shingle is one shingle of its own width. Documents are shingled at
every width that some item has.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    array_sort,
    arrays_zip,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    lower,
    posexplode,
    row_number,
    split,
    struct,
    when,
    xxhash64,
)

from gridmarket.llm.corpus import pack_keyed_rows, select_keyed_texts
from gridmarket.llm.skew import apply_bloom_filter, checkpoint_and_maybe_broadcast
from gridmarket.operators.joins import dimension_join, measure
from gridmarket.session import checkpoint

SHINGLE_WORDS = 5
CONTAINMENT_THRESHOLD = 0.8

# A containing document has at least so many of an item's minima; one chance hit is not enough.
_MIN_GUARANTEED_HITS = 2


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Per row: ``doc_id``, ``contaminated``, the ``item_ids`` in it and their top ``containment``.

    A document contains an item (``item_id``, ``text``) if it has at least ``threshold`` of the
    item's distinct shingles. None is missed. Words are runs of letters and digits, in lower case,
    and an item with fewer words than a shingle has to occur as a whole.

    Texts that are null or have no word neither contain nor are contained; ``containment`` is 0
    without an item. Work is linear in a text's length. Repeated rows and null or shared ids follow
    ``corpus.document_key`` in both tables, and a null item id is listed last. Other columns are
    ignored, no documents give no rows, and an empty benchmark contaminates nothing.
    """
    found = (
        _find_containment_matches(docs, benchmark, shingle_words, threshold)
        .groupBy("doc")
        .agg(
            array_sort(collect_set(struct("item_id"))["item_id"]).alias("item_ids"),
            F.max("containment").alias("containment"),
        )
    )
    return (
        select_keyed_texts(docs)
        .join(found, "doc", "left")
        .select(
            "doc_id",
            isnotnull("item_ids").alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("containment", lit(0.0)).alias("containment"),
        )
    )


def remove_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """The rows in which ``contained_items`` finds nothing, with all their columns unchanged."""
    tainted = (
        _find_containment_matches(docs, benchmark, shingle_words, threshold)
        .select("doc")
        .distinct()
    )
    return (
        pack_keyed_rows(docs)
        .join(checkpoint_and_maybe_broadcast(tainted), "doc", "left_anti")
        .select("row.*")
    )


def _find_containment_matches(
    docs: DataFrame, benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Each ``doc`` and ``item_id`` whose exact ``containment`` reaches the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError(f"containment is a share above 0 and up to 1, not {threshold}")
    texts = select_keyed_texts(docs)
    items = checkpoint(_build_item_shingles(benchmark, width, Fraction(str(threshold))))
    widths = sorted(
        row.width for row in items.select("width").distinct().take(width)
    ) or [width]
    hashed = _explode_shingles(texts, width, widths)
    candidates = checkpoint(_find_candidate_pairs(hashed, items.filter("is_minimum")))

    suspects = texts.join(
        checkpoint_and_maybe_broadcast(candidates.select("doc").distinct()),
        "doc",
        "left_semi",
    )
    present = apply_bloom_filter(
        _explode_shingles(suspects, width, widths), items, "hash"
    )
    wanted = measure(
        items.select("item", "item_id", "n_shingles", "may_lack", "shingle")
    )
    return (
        dimension_join(candidates, wanted, ["item"], "inner")
        .join(present.hint("merge"), ["doc", "shingle"], "left_semi")
        .groupBy("doc", "item", "item_id", "n_shingles", "may_lack")
        .count()
        .filter(col("count") >= col("n_shingles") - col("may_lack"))
        .select(
            "doc", "item_id", (col("count") / col("n_shingles")).alias("containment")
        )
    )


def _build_item_shingles(
    benchmark: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Each item's distinct shingles, with its size ``partition`` and which of them are its minima.

    Shingles that several items share, such as those of a question's template, rank last, so that
    they make as few candidates as possible.
    """

    def may_lack(size: Column) -> Column:
        slack = 1 - threshold
        return call_function("div", size * slack.numerator, lit(slack.denominator))

    items = select_keyed_texts(benchmark.select(col("item_id").alias("doc_id"), "text"))
    shingles = (
        _explode_shingles(items, width, range(1, width + 1))
        .filter(col("width") == least("n_words", lit(width)))
        .selectExpr("doc AS item", "doc_id AS item_id", "width", "shingle", "hash")
        .distinct()
    )
    unshared = (
        shingles.groupBy("hash")
        .agg(count("*").alias("n_items"), F.min("item").alias("item"))
        .filter(col("n_items") == 1)
    )
    item = Window.partitionBy("item")
    upper_bound = F.pow(2, "partition").cast("long")
    return (
        shingles.join(unshared, ["item", "hash"], "left")
        .withColumn("n_shingles", count("*").over(item))
        .withColumn("rank", row_number().over(item.orderBy(isnull("n_items"), "hash")))
        .withColumn("partition", ceil(log2("n_shingles")))
        .withColumn("may_lack", may_lack(col("n_shingles")))
        .withColumn(
            "n_minima",
            least("n_shingles", may_lack(upper_bound) + _MIN_GUARANTEED_HITS),
        )
        .withColumn("is_minimum", col("rank") <= col("n_minima"))
    )


def _find_candidate_pairs(hashed: DataFrame, minima: DataFrame) -> DataFrame:
    """Each ``doc`` and ``item`` of which it lacks no more minima than it may lack shingles."""
    partitions = minima.groupBy("partition").agg(
        F.min(col("n_shingles") - col("may_lack")).alias("least_size"),
        F.max("hash").alias("ceiling"),
    )
    ceiling = lit(-(2**63))
    for partition in partitions.orderBy("ceiling").take(64):
        is_large_enough = col("n_words") >= partition.least_size
        ceiling = when(is_large_enough, partition.ceiling).otherwise(ceiling)
    sketches = hashed.filter(col("hash") <= ceiling).select("doc", "hash")
    sketches = apply_bloom_filter(sketches, minima, "hash")
    needed = (col("n_minima") - col("may_lack")).alias("needed")
    return (
        dimension_join(
            sketches, measure(minima.select("hash", "item", needed)), ["hash"], "inner"
        )
        .groupBy("doc", "item", "needed")
        .agg(count_distinct("hash").alias("hits"))
        .filter(col("hits") >= col("needed"))
        .select("doc", "item")
    )


def _explode_shingles(
    texts: DataFrame, widest: int, widths: Sequence[int]
) -> DataFrame:
    """Each ``shingle`` of each ``width`` in a text of ``n_words``, with its ``hash``.

    Shingles are padded with nulls to ``widest`` words. Zipping shifted slices, rather than mapping
    a lambda, keeps the work in generated code.
    """
    words = array_remove(split(lower("text"), r"[^\p{L}\p{M}\p{N}]+"), "")
    names = [f"w{shift}" for shift in range(widest)]
    width = col("width")
    shifted = (
        F.slice("words", 1 + shift, "n_words").alias(n) for shift, n in enumerate(names)
    )
    leading = (
        when(width > shift, col("run")[n]).alias(n) for shift, n in enumerate(names)
    )
    each_width = explode(lit(list(widths))) if len(widths) > 1 else lit(widths[0])
    return (
        texts.select("doc", "doc_id", words.alias("words"))
        .withColumn("n_words", coalesce(array_size("words"), lit(0)))
        .select("*", posexplode(arrays_zip(*shifted)).alias("place", "run"))
        .withColumn("width", each_width)
        .filter(col("place") + width <= col("n_words"))
        .select("doc", "doc_id", "n_words", "width", struct(*leading).alias("shingle"))
        .withColumn("hash", xxhash64("shingle"))
    )
