"""Finds benchmark texts inside documents with a positional inverted index.

Items are cut into windows of ten words.  The index holds postings of the
windows' rarest words only: where each stands in the documents, with its
neighbours.  A posting minus the word's offset in a window is a place where the
window may start; the window's other words are then intersected at their own
offsets, rarest first for near matches, all at once for exact ones.  Common
words are never looked up, so a benchmark costs little however large the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rechargewatch.llm.tables import documents, id_and_text, stored

WINDOW = 10

#: Lower-case letters, digits and all characters beyond ASCII make words.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text, A to Z in lower case and other letters as they are."""
    ascii_only = F.octet_length(text) == F.length(text)  # lower() is faster, but changes letters beyond ASCII
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def with_key(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``text_key``: what is found depends on the text alone."""
    return id_and_text(docs).withColumn("text_key", F.xxhash64("text"))


def item_windows(items: DataFrame) -> DataFrame:
    """Each item's windows: ``item_id``, ``at`` (its first word) and ``phrase``.

    An item of fewer than ``WINDOW`` words is one window; one without words, or
    a null text, has none.  Rows that share an id count as one item, as do rows
    without an id; a window that they repeat at the same place is listed once.
    """
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    listed = items.select(item_id.alias("item_id"), words(F.coalesce("text", F.lit(""))).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))
    return listed.select("item_id", "words", F.explode(starts).alias("at")).select(
        "item_id", "at", F.slice("words", F.col("at"), WINDOW).alias("phrase")
    ).distinct()


def rarest_words(windows: DataFrame, docs: DataFrame, n: int = 1) -> DataFrame:
    """The windows with their ``n`` rarest words, of those that occur, as ``anchors``.

    ``complete`` tells whether the documents hold all words of a window.  Anchors
    are (count, offset, word), rarest first.
    """
    vocabulary = stored(windows.select(F.explode("phrase").alias("word")).distinct(), "benchmark-words")
    seen = docs.select(F.explode(words(F.col("text"))).alias("word")).join(vocabulary, "word").groupBy("word").count()
    placed = windows.select("item_id", "at", "phrase", F.posexplode("phrase").alias("offset", "word")).join(stored(seen, "word-counts"), "word")
    return (
        placed.groupBy("item_id", "at", "phrase")
        .agg(F.sort_array(F.collect_list(F.struct("count", "offset", "word"))).alias("found"))
        .select("item_id", "at", "phrase", F.slice("found", 1, n).alias("anchors"), (F.size("found") == F.size("phrase")).alias("complete"))
    )


def postings(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Where the ``word`` of each anchor stands: ``text_key``, ``pos`` and ``around``.

    ``around`` has up to WINDOW - 1 words before, the word itself, and as many
    behind it; ``before`` says how many come first.
    """
    wanted = stored(anchors.select("word").distinct(), "anchor-words")
    listed = docs.select("text_key", words(F.col("text")).alias("words"))
    placed = listed.select("text_key", "words", F.posexplode("words").alias("pos", "word")).join(wanted, "word")
    before = F.least(F.col("pos"), F.lit(WINDOW - 1))
    return placed.select(
        "text_key", "word", "pos", before.alias("before"), F.slice("words", F.col("pos") - before + 1, before + WINDOW).alias("around")
    )


def exact_matches(docs: DataFrame, rated: DataFrame) -> DataFrame:
    """Every place where a window occurs: ``text_key``, ``start``, ``size``, ``item_id``.

    ``docs`` comes from ``with_key``, ``rated`` from ``rarest_words``.
    """
    anchor = F.col("anchors")[0]
    windows = stored(rated.where("complete").select("item_id", "phrase", anchor["offset"].alias("offset"), anchor["word"].alias("word")), "windows")
    first = F.col("before") - F.col("offset") + 1  # where the window would begin in ``around``
    same = (first >= 1) & (F.slice("around", F.greatest(first, F.lit(1)), F.size("phrase")) == F.col("phrase"))
    return (
        postings(docs, windows)
        .join(windows, "word")
        .where(same)
        .select("text_key", (F.col("pos") - F.col("offset")).alias("start"), F.size("phrase").alias("size"), "item_id")
        .distinct()
    )


def near_matches(docs: DataFrame, rated: DataFrame, slack: int = 3) -> DataFrame:
    """Windows whose two rarest words stand about as far apart as in the item.

    Intersects the two words' postings, moved back by their offsets, and allows
    a difference of ``slack`` words; finds reworded copies that exact matching
    misses.  Half of the window's words must stand around each of the two, so
    that two common words prove nothing.  Windows of a single word are left to
    ``exact_matches``; ``rated`` has two anchors for the others.
    """
    lists = rated.where(F.size("anchors") == 2).select("item_id", "at", "phrase", F.posexplode("anchors").alias("list", "anchor"))
    lists = stored(lists.select("item_id", "at", "phrase", "list", F.col("anchor.offset").alias("offset"), F.col("anchor.word").alias("word")), "anchors")
    alike = 2 * F.size(F.array_intersect("phrase", "around")) >= F.size(F.array_distinct("phrase"))
    starts = postings(docs, lists).join(lists, "word").where(alike)
    starts = stored(starts.select("text_key", "item_id", "at", "list", (F.col("pos") - F.col("offset")).alias("start")).distinct(), "starts")
    width = slack + 1  # a start meets those of its own stretch and of the two beside it
    rare = starts.where("list = 0").select("text_key", "item_id", "at", "start", F.explode(F.array(*[F.floor(F.col("start") / width) + i for i in (-1, 0, 1)])).alias("stretch"))
    next_rare = starts.where("list = 1").select("text_key", "item_id", "at", F.col("start").alias("other"), F.floor(F.col("start") / width).alias("stretch"))
    pairs = rare.join(next_rare, ["text_key", "item_id", "at", "stretch"]).where(F.abs(F.col("start") - F.col("other")) <= slack)
    return pairs.select("text_key", "start", "item_id").distinct()


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For every row: ``n_words``, ``n_hit``, ``item_ids`` (sorted), ``contaminated`` and ``near_item_ids``.

    A word is hit when any window's occurrence covers it.  ``near_item_ids`` has
    the items of which a window occurs at least in other words; they don't count
    as contamination.  A null or empty text has no words; repeated rows get the
    same result each.
    """
    keyed = with_key(docs)
    rated = stored(rarest_words(item_windows(items), keyed, 2), "rated-windows")
    matches = stored(exact_matches(keyed, rated), "matches")
    near = near_matches(keyed, rated).groupBy("text_key").agg(F.sort_array(F.collect_set("item_id")).alias("near_item_ids"))
    sofar = Window.partitionBy("text_key").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    places = matches.select("text_key", "start", "size").distinct().withColumn("covered", F.coalesce(F.max(end).over(sofar), F.lit(0)))
    hits = places.groupBy("text_key").agg(F.sum(F.greatest(end - F.greatest("start", "covered"), F.lit(0))).alias("n_hit"))
    found = matches.groupBy("text_key").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    results = stored(hits.join(found, "text_key").join(near, "text_key", "full"), "contaminated-texts")
    return (
        keyed.select("doc_id", "text_key", F.size(words(F.col("text"))).cast("long").alias("n_words"))
        .join(results, "text_key", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            F.col("n_hit").isNotNull().alias("contaminated"),
            F.coalesce("near_item_ids", F.array().cast("array<string>")).alias("near_item_ids"),
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in whose text no window occurs, with their columns unchanged."""
    keyed = with_key(docs)
    found = stored(exact_matches(keyed, rarest_words(item_windows(items), keyed)).select(F.col("text_key").alias("contaminated text")).distinct(), "contaminated-texts")
    key = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    return docs.join(found, key == F.col("contaminated text"), "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, as counts and a digest of the items."""
    result = contamination(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return result.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_item_ids").cast("long").alias("n_near_items"),
        F.array_join("near_item_ids", ",").alias("near_items"),
    )
