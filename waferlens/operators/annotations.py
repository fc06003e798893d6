"""Engineer labels of wafer-map patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferlens.config import RUN_KEY


def annotation_agreement(annotations: DataFrame) -> DataFrame:
    """Per run: labels, distinct labels, annotators and the consensus pattern, if any."""
    return (annotations.groupBy(*RUN_KEY)
            .agg(F.count("pattern").alias("labels"),
                 F.count_distinct("pattern").alias("distinct_labels"),
                 F.count_distinct("annotator").alias("annotators"),
                 F.min("pattern").alias("_one"))
            .withColumn("consensus", F.when(F.col("distinct_labels") == 1, F.col("_one")))
            .drop("_one"))


# Expected-result SQL (DuckDB dialect) over views named like the input tables, stating
# what the queries above return; the tests compare each query with it.

ANNOTATION_AGREEMENT_SQL = """
SELECT WaferNr, MeasurementSession, MeasurementSeries, MeasurementName, Chip,
       count(pattern)::BIGINT AS labels, count(DISTINCT pattern)::BIGINT AS distinct_labels,
       count(DISTINCT annotator)::BIGINT AS annotators,
       CASE WHEN count(DISTINCT pattern) = 1 THEN min(pattern) END AS consensus
FROM map_annotations GROUP BY ALL"""
