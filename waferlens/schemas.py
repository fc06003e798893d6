"""Declared schemas of the tables the pipeline reads and writes.

Streams must be read with a declared schema, and batch reads use the same one
so that a renamed or retyped upstream column fails loudly instead of silently
changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

COORD = T.StructType([
    T.StructField("X_OnWafer", T.IntegerType()),
    T.StructField("Y_OnWafer", T.IntegerType()),
])

WAFERMAP = T.MapType(COORD, T.DoubleType())

PROBE_MEASUREMENTS = T.StructType([
    T.StructField("InputSubstrateName", T.StringType()),
    T.StructField("SerialNumber", T.StringType()),
    T.StructField("MeasurementSession", T.StringType()),
    T.StructField("MeasurementSeries", T.StringType()),
    T.StructField("SeriesSuffix", T.StringType()),
    T.StructField("MeasurementName", T.StringType()),
    T.StructField("Product", T.StringType()),
    T.StructField("Process", T.StringType()),
    T.StructField("X_InputSubstrate", T.IntegerType()),
    T.StructField("Y_InputSubstrate", T.IntegerType()),
    T.StructField("ValueReal", T.DoubleType()),
    T.StructField("MeasurementSeriesStartTime", T.TimestampType()),
    T.StructField("IngestedAt", T.TimestampType()),
])

SELECTED_MEASUREMENTS = T.StructType([
    T.StructField("WaferNr", T.StringType()),
    T.StructField("Serial", T.StringType()),
    T.StructField("MeasurementSession", T.StringType()),
    T.StructField("MeasurementSeries", T.StringType()),
    T.StructField("SeriesSuffix", T.StringType()),
    T.StructField("MeasurementName", T.StringType()),
    T.StructField("Chip", T.StringType()),
    T.StructField("X_OnWafer", T.IntegerType()),
    T.StructField("Y_OnWafer", T.IntegerType()),
    T.StructField("RhMeasurement", T.DoubleType()),
    T.StructField("MeasurementSeriesStartTime", T.TimestampType()),
])

WAFER_MAPS = T.StructType([
    T.StructField("WaferNr", T.StringType()),
    T.StructField("MeasurementSession", T.StringType()),
    T.StructField("MeasurementSeries", T.StringType()),
    T.StructField("MeasurementName", T.StringType()),
    T.StructField("Chip", T.StringType()),
    T.StructField("WafermapDict", WAFERMAP),
    T.StructField("MeasurementCount", T.LongType()),
    T.StructField("MeasurementSeriesStartTime", T.TimestampType()),
    T.StructField("GeneratedAt", T.TimestampType()),
    T.StructField("layer", T.StringType()),
])

MAP_ANNOTATIONS = T.StructType([
    T.StructField("WaferNr", T.StringType()),
    T.StructField("MeasurementSession", T.StringType()),
    T.StructField("MeasurementSeries", T.StringType()),
    T.StructField("MeasurementName", T.StringType()),
    T.StructField("Chip", T.StringType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("annotated_at", T.TimestampType()),
])

WAFER_STATS = T.StructType([
    T.StructField("substrate_id", T.StringType()),
    T.StructField("serial", T.StringType()),
    T.StructField("measurement_session", T.StringType()),
    T.StructField("series_suffix", T.StringType()),
    T.StructField("measurement_name", T.StringType()),
    T.StructField("wafermap", WAFERMAP),
    T.StructField("wafermap_normalized", WAFERMAP),
    T.StructField("mean_value", T.DoubleType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("measurement_count", T.LongType()),
])

WAFER_PREDICTIONS = T.StructType([
    T.StructField("substrate_id", T.StringType()),
    T.StructField("serial", T.StringType()),
    T.StructField("measurement_session", T.StringType()),
    T.StructField("series_suffix", T.StringType()),
    T.StructField("measurement_name", T.StringType()),
    T.StructField("wafer_status", T.StringType()),
    T.StructField("quality_score", T.DoubleType()),
    T.StructField("mean_value", T.DoubleType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("measurement_count", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("prediction_timestamp", T.TimestampType()),
    T.StructField("layer", T.StringType()),
])

# Table name -> declared schema, for the readers in ``waferlens.sources``.
TABLE_SCHEMAS = {
    "probe_measurements": PROBE_MEASUREMENTS,
    "wafer_maps": WAFER_MAPS,
    "map_annotations": MAP_ANNOTATIONS,
    "wafer_stats": WAFER_STATS,
    "wafer_predictions": WAFER_PREDICTIONS,
}
