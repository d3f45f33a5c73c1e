"""Unicode-aware tokenization of review text into words, keywords and terms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.arrays import let

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Words that meet the minimum keyword length but are uninformative in banking app reviews.
KEYWORD_STOP_WORDS = "the and for with from this that its app bank banking".split()

MIN_KEYWORD_LENGTH = 3
MIN_LATIN_LENGTH = 3
MIN_TERM_LENGTH = 2


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Remove Unicode whitespace from both ends; Spark's ``trim`` removes only plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_text(text: Column | str) -> Column:
    """Return false for null, empty or whitespace-only text; never null."""
    return null_to_empty(text).rlike(r"\P{IsWhite_Space}")


def text_length(text: Column | str) -> Column:
    """Return the length in code points; null for null or empty text so averages exclude it."""
    return F.nullif(F.length(text), F.lit(0))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, preserving order; null yields an empty array.

    Characters other than letters, numbers, underscores and whitespace are removed before splitting,
    so "e-mail" is one word and emoji are dropped.
    """
    cleaned = F.regexp_replace(
        F.lower(null_to_empty(text)), r"[^\p{L}\p{IsWhite_Space}\p{N}_]", ""
    )
    return F.regexp_extract_all(cleaned, F.lit(r"\P{IsWhite_Space}+"), 0)


def normalize_word_separators(text: Column | str) -> Column:
    """Normalize text so that ASCII-only tokenization gives the same tokens as ``words``.

    The caller must split on ASCII whitespace and remove other ASCII non-word characters. Only
    non-ASCII text needs the expensive Unicode regexes.
    """
    lowercased = F.lower(null_to_empty(text))
    is_ascii = F.octet_length(lowercased) == F.length(lowercased)
    return F.when(is_ascii, lowercased).otherwise(F.array_join(words(text), " "))


def is_keyword(word: Column) -> Column:
    """Check that a word meets the minimum keyword length and is not a stop word."""
    return (F.length(word) >= MIN_KEYWORD_LENGTH) & ~word.isin(*KEYWORD_STOP_WORDS)


def keywords(text: Column | str) -> Column:
    """Extract keywords from text, preserving order and duplicates."""
    return F.filter(words(text), is_keyword)


def latin_words(text: Column | str) -> Column:
    """Extract maximal runs of three or more a-z letters from lowercased text, for theme modeling."""
    return F.regexp_extract_all(
        F.lower(null_to_empty(text)), F.lit(f"[a-z]{{{MIN_LATIN_LENGTH},}}"), 0
    )


def terms(tokens: Column | str) -> Column:
    """Return unigrams of two or more characters, followed by their bigrams."""

    def append_bigrams(unigrams: Column) -> Column:
        bigrams = F.transform(
            unigrams,
            lambda token, i: F.concat(token, F.lit(" "), F.get(unigrams, i + 1)),
        )
        return F.concat(unigrams, F.array_compact(bigrams))

    return let(
        F.filter(tokens, lambda token: F.length(token) >= MIN_TERM_LENGTH),
        append_bigrams,
    )
