"""A small Python model for ``BatchScorer``, and a template for wrapping other models."""

import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.filesystem import Location, resolve_arrow_path
from starsift.functions.text import WHITE_SPACE
from starsift.schemas import NEGATIVE, POSITIVE

_NON_WORD_PATTERN = re.compile(rf"[^\w{WHITE_SPACE}]")


class WordVoteModel:
    """Classify text by majority vote over the polarity of its lexicon words; ties are NEGATIVE.

    Confidence is the majority label's share of the votes, with add-one smoothing. Like model
    weights, the lexicon is saved to ``folder``, which must be a new directory on shared storage,
    and executors load it lazily on first use.
    """

    def __init__(self, lexicon: DataFrame, folder: str):
        polarity = F.col("polarity")
        terms = lexicon.where(polarity != 0).select(
            "term", (polarity > 0).alias("is_positive")
        )
        terms.write.parquet(folder)
        self._folder = Location(lexicon.sparkSession, folder).qualified()
        self._is_positive = None

    def __call__(self, texts: list[str]) -> list[tuple[str, float]]:
        if self._is_positive is None:
            filesystem, path = resolve_arrow_path(self._folder)
            terms = pq.read_table(path, filesystem=filesystem).to_pydict()
            self._is_positive = dict(zip(terms["term"], terms["is_positive"]))
        return [self._vote(text) for text in texts]

    def _vote(self, text: str) -> tuple[str, float]:
        words = _NON_WORD_PATTERN.sub("", text.lower()).split()
        votes = [self._is_positive.get(word) for word in words]
        pos, neg = votes.count(True), votes.count(False)
        return POSITIVE if pos > neg else NEGATIVE, (max(pos, neg) + 1) / (
            pos + neg + 2
        )
