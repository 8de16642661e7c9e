"""Publish input files to a topic."""

from pyspark.sql import DataFrame

from remitflow.operators.files import drop_header_lines
from remitflow.sources.topics import DEFAULT_TOPIC, Topics


def publish_lines(lines: DataFrame, topics: Topics, topic: str = DEFAULT_TOPIC) -> None:
    """Publish all non-header lines, unparsed and unchanged. Validation is left to the consumer."""
    topics.publish(drop_header_lines(lines), topic)
