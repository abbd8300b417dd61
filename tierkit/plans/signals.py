"""Jobs on audio clips: normalize, low-pass and trim each clip's first channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierkit.functions.signals import fft_low_pass, first_channel, normalize_peak, peak_magnitude, trim_silence
from tierkit.sources.tables import read_table

# Low-pass cutoff, as a Fourier bin index (not hertz).
CUTOFF_BIN = 100


def _clips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clips")


def signal_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clip's first channel scaled to a peak magnitude of one."""
    channel = _clips(spark, data_dir).select("clip_id", first_channel(F.col("channels")).alias("x"))
    with_peak = channel.withColumn("peak", peak_magnitude(F.col("x")))
    return with_peak.select("clip_id", normalize_peak(F.col("x"), F.col("peak")).alias("samples"))


SIGNAL_NORMALIZE_SQL = """
WITH x AS (SELECT clip_id, list_transform(channels[1], lambda v: v::DOUBLE) AS s FROM clips)
SELECT clip_id,
       CASE WHEN s IS NULL OR len(s) = 0 THEN NULL
            WHEN list_max(list_transform(s, lambda v: abs(v))) = 0 THEN s
            ELSE list_transform(s, lambda v: v / list_max(list_transform(s, lambda w: abs(w)))) END AS samples
FROM x
"""


def signal_fft_cut(spark: SparkSession, data_dir: str, cutoff_bin: int = CUTOFF_BIN) -> DataFrame:
    """Each clip's first channel low-passed by zeroing Fourier bins from the cutoff up."""
    clips = _clips(spark, data_dir)
    return clips.select("clip_id", fft_low_pass(first_channel(F.col("channels")), cutoff_bin).alias("samples"))


def signal_trim_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clip's first channel without its quiet lead-in and tail (60 dB below the loudest frame)."""
    clips = _clips(spark, data_dir)
    trimmed = clips.select("clip_id", trim_silence(first_channel(F.col("channels"))).alias("t"))
    return trimmed.select("clip_id", "t.samples", "t.start", "t.end")
