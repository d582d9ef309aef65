"""Finds and removes personal data, and words that would still give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form.  A word of the same text can reveal such an entity even after it is
gone: how far is estimated from the texts of the corpus that hold both, as the
share of the entity's information that the word carries (pointwise mutual
information over self-information).  A word that passes the disclosure limit is
removed wherever it stands in texts that hold the entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rechargewatch.llm.key_filter import KeyFilter
from rechargewatch.llm.tables import documents, free_name, id_and_text, stored

#: Patterns by kind.  Runs are taken whole (++) and begin where the last match
#: ended or a run begins, which finds the same matches without trying every
#: start inside a long run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Share of an entity's information from which on a word discloses it.
DISCLOSURE_LIMIT = 0.9
NOT_WORD = r"[^\p{L}]+"
#: Words, and addresses as a whole, so that no part of an address counts as a word.
WORD_OR_ADDRESS = PATTERNS["email"] + r"|\p{L}+"

SPANS = "array<struct<start:int,end:int,value:string>>"


def occurrences(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` as (start, end, value), in characters, end exclusive.

    What stands between the matches gives their places, so each text is
    searched twice and never once per match.
    """
    pieces = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), F.split(text, pattern).alias("gap"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    # The last gap has no match behind it.
    matched = F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(matched, begin, add, lambda state: state["spans"])


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit fits: from the right, every second digit counts double."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    weighed = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^(?:[0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(16, 19) & passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _only_valid(kind: str) -> Column:
    return F.filter(kind, lambda span: _valid(kind, span["value"]))


def entities(docs: DataFrame) -> DataFrame:
    """``docs`` (``text`` without nulls) with a column of spans for each kind."""
    # A sign that every match contains spares most texts the search.
    signs = {"email": F.col("text").contains("@"), "phone": F.col("text").contains("+")}
    found = docs.select("*", *[F.when(signs.get(k, F.lit(True)), occurrences(F.col("text"), p)).otherwise(F.array().cast(SPANS)).alias(k) for k, p in PATTERNS.items()])
    return found.withColumns({k: _only_valid(k) for k in PATTERNS})


def _words(text: Column) -> Column:
    """The different words of a text, in small letters, without those inside addresses."""
    outside = F.when(text.contains("@"), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.array_distinct(F.transform(F.split(outside, NOT_WORD), F.lower))


def _held() -> Column:
    """All entities of a row, each as its kind and value."""
    return F.concat(*[F.transform(k, lambda span, k=k: F.struct(F.lit(k).alias("kind"), span["value"].alias("value"))) for k in PATTERNS])


def _holds_any() -> Column:
    return F.greatest(*map(F.size, PATTERNS)) > 0


def _later_copies(found: DataFrame, place: str) -> DataFrame:
    """The ``place`` of every row whose text stands at a lesser place too."""
    first = found.groupBy("text_key").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    return found.select("text_key", place).join(first, "text_key").where(F.col(place) > F.col("first")).select(place)


def disclosing_terms(once: DataFrame, n_texts: int, limit: float = DISCLOSURE_LIMIT) -> DataFrame:
    """``text_key`` and ``term``: words to remove from texts that hold an entity.

    ``once`` has each of the ``n_texts`` different texts in one row, with its spans.

    Different texts are counted, so copies of one text prove nothing.  Entities
    that stand in the same texts are rated as one, and so are words, which
    keeps texts full of both from being compared word by entity.

    That a word and an entity share one text is no evidence yet.  This first
    text counts as much as a second one is worth for entities of the same kind:
    the share of words found in two texts whose other text holds the entity too.
    """
    holding = once.where(_holds_any())
    entity_rows = stored(holding.select("text_key", F.inline(_held())).distinct(), "entity-texts")
    entity_sets = entity_rows.groupBy("kind", "value").agg(F.count("*").alias("n_entity"), F.bit_xor("text_key").alias("entity_set"))
    entity_rows = entity_rows.join(entity_sets, ["kind", "value"]).select("text_key", "kind", "n_entity", "entity_set").distinct()

    words = holding.select("text_key", F.explode(_words(F.col("text"))).alias("term"))
    words = stored(words.where("term != ''"), "entity-words")
    # Only words that stand beside an entity are counted in all texts.
    beside, _ = KeyFilter(words.select(F.xxhash64("term").alias("key"))).split(once.select(F.explode(_words(F.col("text"))).alias("term")), F.xxhash64("term"))
    n_term = beside.groupBy("term").agg(F.count("*").alias("n_term"))
    # The chance to meet an entity beside a word must reach this; it is least for an entity of one text.
    least = F.pow(F.col("n_entity") / n_texts, F.lit(1 - limit))
    word_sets = words.groupBy("term").agg(F.count("*").alias("n_held"), F.bit_xor("text_key").alias("word_set")).join(n_term, "term")
    possible = F.col("n_held") >= F.col("n_term") * float(n_texts) ** (limit - 1)
    word_sets = word_sets.where(possible | (F.col("n_term") == 2)).select("term", "n_term", "word_set")
    words = stored(words.join(word_sets, "term"), "rare-words")

    shared = entity_rows.join(words.select("text_key", "n_term", "word_set").distinct(), "text_key")
    shared = stored(shared.where((F.col("n_term") * least <= F.col("n_entity")) | (F.col("n_term") == 2)), "shared-texts")
    pair = ["kind", "n_entity", "entity_set", "n_term", "word_set"]
    together = shared.groupBy(pair).agg(F.count("*").alias("together"))
    again = together.where("n_term = 2").groupBy("kind").agg(((F.count_if(F.col("together") == 2) + 1) / (F.count("*") + 2)).alias("again"))
    chance = (F.col("together") - 1 + F.coalesce("again", F.lit(0.5))) / F.col("n_term")
    revealing = together.join(F.broadcast(again), "kind", "left").where(chance >= least).select(pair)  # a row for each kind
    places = shared.join(revealing, pair).select("text_key", "n_term", "word_set").distinct()
    return words.join(places, ["text_key", "n_term", "word_set"]).select("text_key", "term")


def _term_spans(once: DataFrame, revealing: DataFrame) -> DataFrame:
    """``text_key`` and ``term``, the spans of its revealing words in order.

    The places of a text's words are running sums over its own rows, so a long
    text costs no more for each word than a short one.
    """
    texts = once.select("text_key", "text").join(revealing.select("text_key").distinct(), "text_key", "left_semi")
    values = F.regexp_extract_all("text", F.lit(WORD_OR_ADDRESS), F.lit(0)).alias("value")
    pieces = texts.select("text_key", F.posexplode(F.arrays_zip(values, F.split("text", WORD_OR_ADDRESS).alias("gap"))))
    so_far = Window.partitionBy("text_key").orderBy("pos")
    ends = pieces.select("text_key", F.lower("col.value").alias("term"), F.length("col.value").alias("size"), F.sum(F.length("col.gap") + F.length("col.value")).over(so_far).cast("int").alias("end"))
    spans = ends.join(revealing, ["text_key", "term"]).select("text_key", F.struct((F.col("end") - F.col("size")).alias("start"), "end", F.col("term").alias("value")).alias("span"))
    return spans.groupBy("text_key").agg(F.sort_array(F.collect_list("span")).alias("term"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` with a column of spans for each kind and for ``term``.

    ``docs`` has ``text`` without nulls and ``text_key``, a hash of it.  Every
    row comes back, repeated ones too; an empty text has no spans.
    """
    place = free_name(docs, "place")
    found = stored(entities(docs).withColumn(place, F.monotonically_increasing_id()), "entities")
    later = stored(_later_copies(found, place), "later-copies")
    once = found.join(later, place, "left_anti")
    revealing = stored(disclosing_terms(once, max(found.count() - later.count(), 1)), "disclosing-terms")
    terms = stored(_term_spans(once.where(_holds_any()), revealing), "revealing-terms")
    none = F.array().cast(SPANS)
    with_terms = found.where(_holds_any()).join(terms, "text_key", "left").withColumn("term", F.coalesce("term", none))
    return found.where(~_holds_any()).withColumn("term", none).unionByName(with_terms).drop(place)


def _marked(kind: str) -> Column:
    mark = F.lit("…" if kind == "term" else f"<{kind.upper()}>").alias("mark")
    return F.transform(kind, lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"), mark))


def sanitised(text: Column, kinds: list[str]) -> Column:
    """``text`` with each span replaced by its kind; revealing words leave a blank mark."""

    def cut(state: Column, span: Column) -> Column:
        ahead = span["start"] >= state["at"]
        more = F.concat(state["out"], text.substr(state["at"] + 1, span["start"] - state["at"]), span["mark"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(ahead, more).otherwise(state["out"]).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(F.sort_array(F.concat(*map(_marked, kinds))), begin, cut, lambda s: F.concat(s["out"], text.substr(s["at"] + 1, F.length(text))))


def remove_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns unchanged but for ``text``; a null text stays null."""
    kinds = [*PATTERNS, "term"]
    missing = free_name(docs, "missing")
    others = F.struct(docs["text"].isNull().alias(missing), *[docs[c] for c in docs.columns if c != "text"])
    packed = docs.select(others.alias("row"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    found = find_personal_data(packed.withColumn("text_key", F.xxhash64("text")))
    clean = F.when(F.col("row")[missing], None).when(_holds_any(), sanitised(F.col("text"), kinds)).otherwise(F.col("text"))
    return found.withColumn("text", clean).select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _named(kind: str) -> Column:
    return F.transform(kind, lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"]))


def listed(kinds: list[str]) -> Column:
    """All spans as kind:start:end, by kind and place, separated by commas."""
    return F.array_join(F.concat(*map(_named, kinds)), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places found."""
    docs = id_and_text(documents(spark, data_dir)).withColumn("text_key", F.xxhash64("text"))
    return find_personal_data(docs).select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(listed([*PATTERNS]).cast("binary"), 256).alias("base_sha256"),
        listed([*PATTERNS, "term"]).alias("spans"),
    )
