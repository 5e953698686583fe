"""Finding licence wording by diagonal voting, with built-in functions alone.

Every run of `gram_words` words of a text is hashed and joined to the places where templates have
the same run. A hit at word `d` of the text and word `t` of a template votes for the diagonal
`d - t`, the word at which the template would begin. A verbatim copy fills one diagonal. Inserted
or dropped words move the rest of a copy to a neighbouring diagonal, so those are merged. Last, the
span is verified: only votes whose words, and not just hashes, agree count towards its score.

Texts are read once and never shuffled; only votes and one row per document are.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracekiln.functions.columns import ColumnOrName, zero_if_null, all_not_null
from tracekiln.llm.corpus import null_to_empty
from tracekiln.operators.joins import broadcast_if_small

MAX_BROADCAST_WORDS = 500_000

_SEPARATORS = "".join(
    filter(lambda character: not character.isalnum(), map(chr, range(128)))
)
# Rows that agree in these are copies of one document.
_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_words"]


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame,
    gram_words: int = 3,
    max_drift: int = 8,
    min_score: float = 0.7,
) -> DataFrame:
    """For each row of `documents`: `doc_id`, `n_words` and its `matches` in text order.

    A match has `first_word` and `last_word` (from 0, inclusive), the `template`'s name, its `label`
    and a `score`: the template's words that were found, over the length of the template or of the
    span, whichever is longer.

    A null or empty text has no words and no matches, and a long one is scanned whole. Null and
    repeated ids pass through, with one result per row. Other columns are ignored, and no rows give
    no rows.

    Args:
        templates: `name`, `label`, `text` and `exact`. An exact one counts only word for word.
        gram_words: the length of a voting run. No template may be shorter.
        max_drift: how many words a copy may gain or lose in one place.
    """
    wording = templates.select(
        "name", "label", "exact", _split_words("text").alias("words")
    )
    shortest, total = wording.agg(
        F.min(F.size("words")), zero_if_null(F.sum(F.size("words")))
    ).first()
    if shortest is not None and shortest < gram_words:
        raise ValueError(f"every template needs at least {gram_words} words")
    places = broadcast_if_small(
        _index_template_ngrams(wording, gram_words), total, MAX_BROADCAST_WORDS
    )

    diagonals = _collect_diagonal_votes(documents, places, gram_words)
    spans = _score_spans(_merge_nearby_diagonals(diagonals, max_drift), gram_words)
    needed = F.when(F.col("template.exact"), 1.0).otherwise(min_score)
    name = F.col("template.name").alias("template")
    match = F.struct("first_word", "last_word", name, "template.label", "score")
    found = spans.groupBy(*_DOCUMENT_COLUMNS).agg(
        F.sort_array(F.collect_list(F.when(F.col("score") >= needed, match))).alias(
            "matches"
        ),
        F.sum("copies").cast("int").alias("copies"),
    )
    return found.select(
        F.inline(
            F.array_repeat(F.struct("doc_id", "n_words", "matches"), F.col("copies"))
        )
    )


def _split_words(text: ColumnOrName) -> Column:
    """Runs of ASCII letters, digits and all non-ASCII characters, with A to Z in lower case."""
    spaced = F.translate(
        null_to_empty(text),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(spaced, " "), "")


def _grams(length: int) -> Column:
    """Every run of that many `words`, as an array of structs."""
    count = F.greatest(F.size("words") - (length - 1), F.lit(0))
    return F.arrays_zip(
        *(F.slice("words", first + 1, count) for first in range(length))
    )


def _index_template_ngrams(wording: DataFrame, gram_words: int) -> DataFrame:
    """Per `hash` of a run, the `places` at which templates have it."""
    template = F.struct("name", "label", "exact", F.size("words").alias("length"))
    grams = wording.select(
        template.alias("template"),
        F.posexplode(_grams(gram_words)).alias("position", "gram"),
    )
    places = F.collect_list(F.struct("template", "position", "gram"))
    return grams.groupBy(F.xxhash64("gram").alias("hash")).agg(places.alias("places"))


def _collect_diagonal_votes(
    documents: DataFrame, places: DataFrame, gram_words: int
) -> DataFrame:
    """Per document, `template` and `diagonal`, the template positions `confirmed` on it.

    Each row of `documents` also casts one blank vote, which keeps it in the result, and counts
    its `copies`, without a second pass over the texts.
    """
    grams = (
        documents.select(
            "doc_id",
            F.xxhash64(null_to_empty("text")).alias("text_hash"),
            _split_words("text").alias("words"),
        )
        .withColumn("n_words", F.size("words").cast("long"))
        .select(
            *_DOCUMENT_COLUMNS,
            F.posexplode_outer(_grams(gram_words)).alias("word", "gram"),
        )
    )
    is_first = zero_if_null("word") == 0
    blank = F.array(F.lit(None))
    ballots = F.when(is_first, F.coalesce(F.concat("places", blank), blank))
    votes = (
        grams.join(places, F.xxhash64("gram") == F.col("hash"), "left")
        .where(is_first | all_not_null("hash"))
        .withColumn("place", F.explode(ballots.otherwise(F.col("places"))))
    )
    diagonal = (F.col("word") - F.col("place.position")).cast("long").alias("diagonal")
    confirmed = F.when(F.col("gram") == F.col("place.gram"), F.col("place.position"))
    return votes.groupBy(
        *_DOCUMENT_COLUMNS, F.col("place.template").alias("template"), diagonal
    ).agg(
        F.collect_set(confirmed).alias("confirmed"),
        F.count_if(F.col("place").isNull()).alias("copies"),
    )


def _merge_nearby_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Give one `span` number to diagonals of an inexact template that lie close together."""
    along = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy("diagonal")
    is_close = F.col("diagonal") - F.lag("diagonal").over(along) <= max_drift
    opens = F.when(is_close & ~F.col("template.exact"), 0).otherwise(1)
    by_document = diagonals.repartition(*_DOCUMENT_COLUMNS).withColumn("opens", opens)
    return by_document.withColumn("span", F.sum("opens").over(along))


def _score_spans(diagonals: DataFrame, gram_words: int) -> DataFrame:
    """The extent and `score` of each span."""
    spans = diagonals.groupBy(*_DOCUMENT_COLUMNS, "template", "span").agg(
        F.min(F.col("diagonal") + F.array_min("confirmed")).alias("first_word"),
        F.max(F.col("diagonal") + F.array_max("confirmed") + (gram_words - 1)).alias(
            "last_word"
        ),
        F.flatten(F.collect_list("confirmed")).alias("confirmed"),
        F.sum("copies").alias("copies"),
    )
    runs = F.transform(
        "confirmed", lambda first: F.sequence(first, first + (gram_words - 1))
    )
    length = F.greatest("template.length", F.col("last_word") - F.col("first_word") + 1)
    return spans.withColumn("score", F.size(F.array_distinct(F.flatten(runs))) / length)
