"""Licence notices in texts, found by diagonal voting.

All word k-grams of the texts are joined to the positions at which licence
notices hold them. Matches of one quotation lie on one diagonal (position in
the text minus position in the notice); an inserted or missing word moves the
rest to a neighbouring one. So votes are counted per diagonal, neighbouring
diagonals are merged, and a span counts if it covers enough of the notice.
Notices of related licences share most of their words, so of spans that
overlap only the one that explains most of the text counts.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window, functions as F

from emporia.llm.notices import notices

#: Between words stands everything in ASCII that is neither a letter nor a digit.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a licence wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
GRAM_WORDS = 3
#: Diagonals this close belong to one quotation.
NEIGHBOURS = 3
#: Share of a notice's k-grams that a span must hold.
LEAST_COVER = 0.7
#: Words within which spans that overlap begin; more than any notice has.
REACH = 200


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where it is used within a lambda function."""
    return F.transform(F.array(value), use)[0]


def plain_words(text: Column) -> Column:
    """The words of a text in lower case (A-Z only), joined by single spaces; empty for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.trim(F.regexp_replace(lowered, BETWEEN_WORDS, " "))


def words_of(plain: Column | str) -> Column:
    return F.filter(F.split(plain, " "), lambda w: w != "")


def gram_hashes(words: str) -> Column:
    """A hash for each k-gram of an array of words; those that run over the end match nothing."""
    return let(F.col(words), lambda all_words: F.transform(
        all_words, lambda word, i: F.xxhash64(word, *[F.get(all_words, i + j) for j in range(1, GRAM_WORDS)])))


def phrase_places(plain: str, n_words: str, phrase: str) -> Column:
    """How often a phrase stands in joined words, and the word positions of the first and last place."""
    pieces = F.split(plain, f"(?<![^ ]){phrase}(?![^ ])")

    def places(found: Column) -> Column:
        return F.struct(
            (F.size(found) - 1).cast("long").alias("n"),
            F.size(words_of(found[0])).cast("long").alias("first"),
            (F.col(n_words) - F.size(words_of(F.element_at(found, -1))) - len(phrase.split())).cast("long").alias("last"),
        )

    # Most texts do not hold the phrase in any form, which a plain search tells quickly.
    return F.when(F.contains(F.col(plain), F.lit(phrase)), F.get(F.filter(F.array(let(pieces, places)), lambda p: p["n"] > 0), F.lit(0)))


def notice_grams(docs: DataFrame) -> DataFrame:
    """Hash, words and position of every k-gram of the notices; as small as the list of notices."""
    texts = F.array(*[F.struct(F.lit(i).alias("notice"), F.lit(label).alias("label"), F.lit(text).alias("text")) for i, (label, text) in enumerate(notices())])
    listed = docs.sparkSession.range(1).select(F.inline(texts)).select("notice", "label", words_of(plain_words(F.col("text"))).alias("notice_words"))
    grams = listed.select("*", F.posexplode(gram_hashes("notice_words")).alias("notice_at", "gram"))
    n = F.size("notice_words") - (GRAM_WORDS - 1)
    return grams.where(F.col("notice_at") < n).select(
        "notice", "label", "notice_at", "gram", n.alias("notice_grams"), F.slice("notice_words", F.col("notice_at") + 1, GRAM_WORDS).alias("notice_gram"))


def best_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """The ``spans`` that no overlapping span of the same text beats in matched k-grams, or else in the share of its notice."""
    near = Window.partitionBy(*keys).orderBy("first").rangeBetween(-REACH, REACH)
    rivals = spans.withColumn("rivals", F.collect_list(F.struct("first", "last", "covered", "cover")).over(near))
    beaten = F.exists("rivals", lambda r: (r["first"] <= F.col("last")) & (r["last"] >= F.col("first")) & (
        F.struct(r["covered"], r["cover"]) > F.struct("covered", "cover")))
    return rivals.where(~beaten).drop("rivals")


def find_notices(docs: DataFrame, keys: list[str], words: str = "words") -> DataFrame:
    """Spans of notices in the ``words`` of ``docs``: keys, label, first and last word, and the share of the notice.

    Rows with equal keys count as one document.
    """
    hits = (
        docs.select(*keys, words, F.posexplode(gram_hashes(words)).alias("at", "gram"))
        .join(F.broadcast(notice_grams(docs)), "gram")
        .where(F.forall(F.zip_with(F.slice(words, F.col("at") + 1, GRAM_WORDS), "notice_gram", lambda a, b: a == b), lambda same: same))
        .select(*keys, "notice", "label", "notice_grams", "at", "notice_at", (F.col("at") - F.col("notice_at")).alias("diagonal"))
    )
    of_notice = [*keys, "notice", "label", "notice_grams"]
    votes = hits.groupBy(*of_notice, "diagonal").agg(F.collect_set("notice_at").alias("covered"), F.min("at").alias("first"), F.max("at").alias("last"))
    ordered = Window.partitionBy(*of_notice).orderBy("diagonal")
    opens = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(ordered) > NEIGHBOURS).cast("int"), F.lit(1))
    merged = votes.withColumn("opens", opens).withColumn("span", F.sum("opens").over(ordered))
    spans = merged.groupBy(*of_notice, "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("covered"), F.min("first").alias("first"), F.max("last").alias("last"))
    quoted = spans.withColumn("cover", F.col("covered") / F.col("notice_grams")).where(F.col("cover") >= LEAST_COVER)
    return best_spans(quoted, keys).select(
        *keys, "label", F.col("first").cast("long").alias("first_word"), (F.col("last") + GRAM_WORDS - 1).cast("long").alias("last_word"), "cover")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document the licences it names or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` come from
    the phrases, ``labels`` also from quoted notices. ``score`` is 1 where a
    phrase stands, else the largest share of a notice that is quoted. Null
    and empty texts have no words and no labels.
    """
    text_hash = F.xxhash64("text")
    plain = docs.select("doc_id", text_hash.alias("text_hash"), plain_words(F.col("text")).alias("plain"))
    worded = plain.withColumn("words", words_of("plain"))
    quoted = find_notices(worded, ["doc_id", "text_hash"]).groupBy("doc_id", "text_hash").agg(
        F.collect_set("label").alias("quoted"), F.max("cover").alias("cover"))
    quoted = quoted.select(F.col("doc_id").alias("quoted_id"), F.col("text_hash").alias("quoted_hash"), "quoted", "cover")

    counted = plain.withColumn("n_words", F.when(F.col("plain") == "", 0).otherwise(F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit(""))) + 1).cast("long"))
    labelled = [F.when(F.col(f"p{i}").isNotNull(), F.lit(label)) for i, label in enumerate(PHRASES.values())]
    found = counted.withColumns({f"p{i}": phrase_places("plain", "n_words", p) for i, p in enumerate(PHRASES)})
    places = [F.col(f"p{i}") for i in range(len(PHRASES))]
    base = found.select(
        "doc_id", "text_hash", "n_words",
        sum((F.coalesce(p["n"], F.lit(0)) for p in places), F.lit(0)).cast("long").alias("n_base"),
        F.least(*[p["first"] for p in places]).alias("first_word"),
        F.greatest(*[p["last"] for p in places]).alias("last_word"),
        F.array_compact(F.array(*labelled)).alias("named"),
    )
    joined = base.join(quoted, base["doc_id"].eqNullSafe(quoted["quoted_id"]) & (base["text_hash"] == quoted["quoted_hash"]), "left")
    none = F.array().cast("array<string>")
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("named"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("named", F.coalesce("quoted", none))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("cover", F.lit(0.0))).alias("score"),
    )
