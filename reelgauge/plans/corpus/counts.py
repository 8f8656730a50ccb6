"""Word counts over DataFrames with a `line` column, tokenised on whitespace only."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, explode, inline, lit

from reelgauge.functions.text import words
from reelgauge.operators import sketches
from reelgauge.operators.ranking import number_rows, top_n
from reelgauge.sources.text import read_lines

log = logging.getLogger(__name__)


def _explode_words(lines: DataFrame) -> DataFrame:
    return lines.select(explode(words(col("line"))).alias("word"))


def count_words(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each `word` as `cnt`. Also supports streaming DataFrames."""
    return _explode_words(lines).groupBy("word").agg(count("*").alias("cnt"))


def ranked_vocabulary(lines: DataFrame) -> DataFrame:
    """Rank all words by descending frequency as `position`, breaking ties in code point order."""
    return number_rows(count_words(lines), [desc("cnt"), "word"], "position")


def report_top_words(spark: SparkSession, text_path: str, n: int = 10) -> DataFrame:
    """Log and return the `n` most frequent words in a text file or directory."""
    top_words = top_n(
        count_words(read_lines(spark, text_path)), [desc("cnt"), "word"], n
    ).toArrow()
    for row in top_words.to_pylist():
        log.info("word %(position)d: %(word)r occurs %(cnt)d times", row)
    return spark.createDataFrame(top_words)


def heavy_hitters(lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find words with relative frequency of at least `min_support`, in one pass and bounded memory.

    There are no false negatives, no word below `min_support / 2` is reported, and the error in
    `approx_cnt` is less than `min_support * total_words / 4`. These bounds are deterministic.
    """
    candidates = sketches.frequent_items(
        col("word"),
        n=math.ceil(2 / min_support),
        counters=math.ceil(4 * 3.5 / min_support),
    )
    measures = {"candidates": candidates, "total_words": sketches.count("word")}
    keyed_words = _explode_words(lines).withColumn("corpus", lit("whole"))
    return (
        sketches.summarise(keyed_words, ["corpus"], measures)
        .select(inline("candidates").alias("word", "approx_cnt"), "total_words")
        .filter(col("approx_cnt") >= 0.75 * min_support * col("total_words"))
    )
