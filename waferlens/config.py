"""Built-in configuration of the wafer-map pipeline.

Everything the pipeline hard-codes lives here as frozen parameters with
defaults, so a job can be re-aimed at another product mix or grid without
touching operator code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping

# The run key: one wafer map per distinct combination of these columns of the
# canonical (renamed) measurement table.
RUN_KEY = ("WaferNr", "MeasurementSession", "MeasurementSeries", "MeasurementName", "Chip")

# The same key on the raw measurement table, before renaming.
RAW_RUN_KEY = ("InputSubstrateName", "MeasurementSession", "MeasurementSeries", "MeasurementName", "Product")

# The same key in the statistics and predictions tables.
STATS_RUN_KEY = ("substrate_id", "measurement_session", "measurement_series", "measurement_name", "chip")


@dataclass(frozen=True)
class ChipGeometry:
    """Inclusive integer limits of a chip's probe grid."""

    x0: int
    x1: int
    y0: int
    y1: int

    @property
    def width(self) -> int:
        return self.x1 - self.x0 + 1

    @property
    def height(self) -> int:
        return self.y1 - self.y0 + 1

    @property
    def nodes(self) -> int:
        return self.width * self.height


# Chip -> inclusive grid limits (x0, x1, y0, y1) of the four known chips.
DEFAULT_GEOMETRY: Mapping[str, ChipGeometry] = MappingProxyType({
    "Castor": ChipGeometry(10, 232, -5, 439),
    "Pollux": ChipGeometry(4, 224, 8, 444),
    "Helena": ChipGeometry(6, 250, 6, 336),
    "Monsun": ChipGeometry(2, 107, 0, 170),
})

# Product -> the one measurement name kept for wafer maps.
DEFAULT_PRODUCT_RULES: Mapping[str, str] = MappingProxyType({
    "Castor": "CSR_40_01_01",
    "Pollux": "PLX_40_01_01",
})

# Rules used to rebuild maps for all four chips over the whole history.
BACKFILL_PRODUCT_RULES: Mapping[str, str] = MappingProxyType({
    "Castor": "CSR_40_01_01",
    "Pollux": "PLX_40_01_01",
    "Helena": "HLN_40_01_01",
    "Monsun": "MSN_40_01_01",
})

# Defect-pattern classes engineers use when labelling maps.
PATTERN_CLASSES = ("none", "center", "edge_ring", "gradient", "cluster", "scratch")


@dataclass(frozen=True)
class SelectionConfig:
    """Which raw readings feed the wafer maps.

    ``since`` is an inclusive UTC lower bound on the series start time; ``None``
    disables it (used for backfills over all history).
    """

    rules: Mapping[str, str] = field(default_factory=lambda: DEFAULT_PRODUCT_RULES)
    process: str = "Prober"
    suffix: str = "L3"
    since: str | None = "2026-01-01 00:00:00"


@dataclass(frozen=True)
class RasterConfig:
    """How a wafer map becomes an image.

    ``vmin``/``vmax`` fix the normalization bounds of the median-centered values;
    ``None`` takes the run's own least or greatest value. Grid nodes outside the
    convex hull of the sites take ``fill``.
    """

    geometry: Mapping[str, ChipGeometry] = field(default_factory=lambda: DEFAULT_GEOMETRY)
    vmin: float | None = None
    vmax: float | None = None
    fill: float = 0.0
    width: int = 256
    height: int = 256


# Pass/fail rule of the placeholder scoring model.
MAX_PASS_RANGE = 10.0
PLACEHOLDER_MODEL_VERSION = "PLACEHOLDER_MODEL_V1"

# Version stamped on scores of the model learned from engineers' labels.
LEARNED_MODEL_VERSION = "LEARNED_MODEL_V1"

# Watermark declared on the series start time of streamed readings.
WATERMARK_DELAY = "30 days"


# Session settings the jobs are designed for on a cluster. Adaptive execution
# sizes shuffle partitions from real byte counts, splits skewed join
# partitions and turns small join sides into broadcasts only after measuring
# them; Arrow input batches for the raster stage stay bounded in bytes.
CLUSTER_CONF: Mapping[str, str] = MappingProxyType({
    "spark.sql.session.timeZone": "UTC",
    # Checkpoints of work in progress go once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
})
