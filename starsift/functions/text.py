"""Review text normalisation for the model and term reports."""

import re
import unicodedata
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr, lit, regexp_extract_all

# Negations flip a review's sentiment, so they are kept even if they appear in the stop word list.
NEGATIONS = ("no", "not", "nor", "never", "none", "neither", "cannot")

# Model input text. New submissions have no title, and complaint terms exclude the title.
TITLE_AND_TEXT = "concat_ws(' ', review_title, review_text)"

_LINK = r"(?:https?://|www\.)\P{IsWhite_Space}+"
_WORD = "[a-z0-9]+"


def get_effective_stop_words(stop_words: Iterable[str]) -> list[str]:
    """Return the sorted stop words, excluding negations and entries that can never match a token."""
    return sorted(
        word
        for word in set(stop_words).difference(NEGATIONS)
        if re.fullmatch(_WORD, word)
    )


def is_blank(text: str) -> Column:
    """Check whether the text is null, empty or only Unicode whitespace."""
    return expr(rf"coalesce({text}, '') NOT RLIKE r'\P{{IsWhite_Space}}'")


def lowercase_and_strip_urls(text: str) -> Column:
    """Lowercase the text and replace each URL with a space. Null becomes ''."""
    # Replace dotted and dotless capital I explicitly, because a JVM in a Turkish locale lowercases them differently.
    lowered = (
        f"lower(replace(replace(coalesce({text}, ''), 'I', 'i'), 'İ', '{'İ'.lower()}'))"
    )
    may_contain_url = " OR ".join(
        f"contains({text}, '{marker}')" for marker in ("://", "w.", "W.")
    )
    return expr(
        f"CASE WHEN {may_contain_url} THEN regexp_replace({lowered}, r'{_LINK}', ' ') ELSE {lowered} END"
    )


def words(text: str) -> Column:
    """Tokenise the text into runs of a-z and 0-9 after lowercasing it and removing URLs."""
    return regexp_extract_all(lowercase_and_strip_urls(text), lit(_WORD), 0)


def remove_stop_words(tokens: str, stop_words: Iterable[str]) -> Column:
    """Remove stop words from a token array produced by ``words``, keeping negations."""
    stop_words_sql = "', '".join(get_effective_stop_words(stop_words))
    return expr(f"filter({tokens}, word -> word NOT IN ('{stop_words_sql}'))")


def fold_case_and_accents(name: str) -> Column:
    """Lowercase and strip accents. Uses a UDF as Spark cannot decompose Unicode, so apply to distinct names only."""

    def normalise(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text)
        return "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        ).lower()

    @arrow_udf("string")
    def fold_names(names: pa.Array) -> pa.Array:
        return pa.array(
            [text and normalise(text) for text in names.to_pylist()], pa.string()
        )

    return fold_names(expr(name))
