"""Scorer selection for jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from moodstream.operators.external_scorers import TransformerScorer, textblob_scorer
from moodstream.operators.learning import LearnedScorer
from moodstream.operators.scoring import LexiconScorer, Scorer
from moodstream.sources.lexicon import read_lexicon

LEXICON = "lexicon"


def load_scorer(
    spark: SparkSession, scorer: str = LEXICON, lexicon: str | None = None
) -> Scorer:
    """Load the scorer specified as `lexicon`, `textblob`, `learned:<folder>` or `transformer:<folder>`."""
    if lexicon is not None and scorer != LEXICON:
        raise ValueError(f"the scorer {scorer!r} has no use for a lexicon")
    match scorer.split(":", 1):
        case ["lexicon"]:
            return LexiconScorer(read_lexicon(spark, lexicon))
        case ["textblob"]:
            return textblob_scorer()
        case ["learned", model_dir]:
            return LearnedScorer(model_dir)
        case ["transformer", model_dir]:
            return TransformerScorer(spark, model_dir)
    raise ValueError(
        f"{scorer!r} is none of lexicon, textblob, learned:<folder> and transformer:<folder>"
    )
