"""Streaming word counts."""

from pyspark.sql import DataFrame

from reelgauge.plans.corpus.counts import count_words
from reelgauge.streaming.live import StreamingAggregate


class WordCounts(StreamingAggregate):
    """Counts each word in a stream of lines, such as one from `sources.text.stream_lines`."""

    schema = "word string, cnt bigint"
    keys = ("word",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return count_words(stream)
