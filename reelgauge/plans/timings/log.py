"""Format and parse the `PERF_RESULT` log lines that jobs use to report timings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, str_to_map, trim

_RESULT_MARKER = "PERF_RESULT"
_RESULT_PATTERN = (
    rf"^ *{_RESULT_MARKER} (engine=[a-z]+ )?executor_instances=([0-9]{{1,9}}|\?) "
    r"elapsed_seconds=[0-9]+(\.[0-9]+)? *\z"
)


def format_result_line(
    seconds: float, executors: int | None, engine: str | None = None
) -> str:
    """Format a result line. Zero executors means a local run; no engine means cached data."""
    fields = {
        "engine": engine,
        "executor_instances": "?" if executors is None else executors,
        "elapsed_seconds": f"{seconds:.3f}",
    }
    pairs = [f"{name}={value}" for name, value in fields.items() if value is not None]
    return " ".join([_RESULT_MARKER, *pairs])


def parse_results(log_lines: DataFrame) -> DataFrame:
    """Parse `engine`, `executors` and `seconds` from lines that fully match the result format.

    `engine` and `executors` are null if the line does not specify them.
    """
    results = log_lines.filter(
        col("line").contains(_RESULT_MARKER) & col("line").rlike(_RESULT_PATTERN)
    )
    field_map = str_to_map(trim("line"), lit(" "), lit("="))
    fields = col("fields")
    return results.withColumn("fields", field_map).select(
        "suite",
        "ts",
        "line_id",
        fields["engine"].alias("engine"),
        fields["executor_instances"].try_cast("int").alias("executors"),
        fields["elapsed_seconds"].cast("double").alias("seconds"),
    )
