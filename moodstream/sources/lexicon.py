"""Sentiment lexicons: a small built-in English default or a user-supplied table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodstream import schemas
from moodstream.sources.tables import read_table

# Hand-picked opinion words keyed by (polarity, subjectivity), in thousandths.
OPINION_WORDS = {
    (
        1000,
        900,
    ): "amazing awesome best brilliant excellent fantastic flawless incredible legendary magnificent "
    "outstanding perfect phenomenal spectacular superb wonderful",
    (
        750,
        750,
    ): "beautiful clutch delighted dominant elite epic excited exciting great happy impressive love loved "
    "lovely proud stunning thrilled thrilling unstoppable",
    (
        500,
        600,
    ): "better cool enjoy enjoyable enjoyed entertaining favorite favourite fun glad good hopeful lucky nice "
    "smart smooth sweet talented underrated",
    (
        300,
        300,
    ): "accurate clean consistent decent effective efficient fair healthy improved promising reliable sharp "
    "solid steady strong",
    (0, 600): "crazy odd strange surprising unusual weird wild",
    (
        -300,
        300,
    ): "expensive hurt inconsistent inefficient injured rusty shaky slow sore struggling tired weak",
    (
        -500,
        600,
    ): "annoying bad boring dull lazy messy overrated poor sad selfish sloppy unfair unlucky upset worried "
    "worse wrong",
    (
        -750,
        800,
    ): "angry disappointed disappointing dumb embarrassing frustrated frustrating hate hated miserable "
    "painful ridiculous rigged stupid ugly useless",
    (
        -1000,
        1000,
    ): "abysmal atrocious awful disaster disgraceful disgusting dreadful garbage horrible pathetic "
    "terrible trash unwatchable worst",
}

# Words that strengthen or weaken the following opinion word, keyed by multiplier in thousandths.
INTENSIFIERS = {
    1800: "absolutely extremely incredibly insanely utterly",
    1400: "really so super too totally truly very",
    800: "fairly pretty rather",
    500: "barely kinda slightly somewhat",
}


def read_lexicon(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the `schemas.LEXICON` table at `path`, defaulting to the built-in English lexicon."""
    if path is not None:
        return read_table(spark, path, schemas.LEXICON)
    opinions = [
        (word, *scores, None)
        for scores, words in OPINION_WORDS.items()
        for word in words.split()
    ]
    intensifiers = [
        (word, None, None, factor)
        for factor, words in INTENSIFIERS.items()
        for word in words.split()
    ]
    return spark.createDataFrame(opinions + intensifiers, schemas.LEXICON)
