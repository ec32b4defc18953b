"""Text columns of a message: joined text, body length, tokens, stop words.

Everything here is a native Spark expression so it stays inside whole-stage
code generation and works unchanged on streaming DataFrames.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII punctuation (Java's POSIX \p{Punct}) and ASCII whitespace.
WORD_SPLIT_PATTERN = r"[\p{Punct}\s]+"
# One ASCII whitespace character, as Java's \s.
WHITESPACE_PATTERN = r"\s"

HAM = "ham"
SPAM = "spam"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_text(subject="subject", body="body") -> Column:
    """Subject, one space, body; a missing part counts as empty text, so never NULL."""
    return F.concat(F.coalesce(_col(subject), F.lit("")), F.lit(" "), F.coalesce(_col(body), F.lit("")))


def body_length(body="body") -> Column:
    """Number of Unicode code points of the body, 0 when NULL."""
    return F.coalesce(F.length(_col(body)), F.lit(0)).cast("int")


def label_value(label_text="label_text") -> Column:
    """Fixed class index: exactly 'ham' is 0.0, exactly 'spam' is 1.0, anything else NULL."""
    c = _col(label_text)
    return F.when(c == HAM, F.lit(0.0)).when(c == SPAM, F.lit(1.0)).cast("double")


def word_tokens(text: Column | str) -> Column:
    """Lower-case and split at runs of ASCII punctuation and whitespace; empties dropped."""
    return F.array_remove(F.split(F.lower(_col(text)), WORD_SPLIT_PATTERN, -1), "")


def whitespace_tokens(text: Column | str) -> Column:
    """Lower-case and split at each ASCII whitespace character.

    Adjacent whitespace yields empty tokens and a leading one a leading empty
    token; empty tokens at the end are dropped (Java ``String.split``).
    """
    lowered = F.lower(_col(text))
    trimmed = F.regexp_replace(lowered, r"\s+\z", "")
    return (F.when(lowered == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, WHITESPACE_PATTERN, -1)))


@lru_cache(maxsize=4)
def english_stop_words(language: str = "english") -> tuple[str, ...]:
    """Spark MLlib's default stop-word list for a language (181 words for English)."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def without_stop_words(tokens: Column | str, stop_words: tuple[str, ...] | None = None,
                       tokens_lowercase: bool = False) -> Column:
    """Drop stop words (compared in lower case), keeping order and repeats of the rest.

    ``tokens_lowercase`` skips lower-casing tokens that are lower case already.
    """
    words = list(stop_words if stop_words is not None else english_stop_words())
    if tokens_lowercase:
        return F.filter(_col(tokens), lambda t: ~t.isin(words))
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))


def filtered_tokens(subject="subject", body="body", stop_words: tuple[str, ...] | None = None) -> Column:
    """Default token pipeline of a message: joined text, word tokens, no stop words."""
    return without_stop_words(word_tokens(message_text(subject, body)), stop_words, tokens_lowercase=True)
