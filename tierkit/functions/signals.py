"""Audio clip arithmetic: peak normalization, an FFT low-pass, and silence trimming.

Peak normalization is pure array expressions. The FFT and the frame energies
run in numpy inside Arrow-batched pandas UDFs: one vectorized call per clip,
with Spark distributing the clips.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType


def first_channel(channels: Column) -> Column:
    """The first channel as doubles; NULL when the clip has no channels."""
    return F.transform(F.try_element_at(channels, F.lit(1)), lambda v: v.cast("double"))


def peak_magnitude(samples: Column) -> Column:
    """The largest absolute sample."""
    return F.array_max(F.transform(samples, lambda v: F.abs(v)))


def normalize_peak(samples: Column, peak: Column) -> Column:
    """Samples divided by their peak magnitude; silence stays zero, empty or NULL gives NULL.

    ``peak`` should be a column computed beforehand with ``peak_magnitude``: an
    expression inside the element function would be evaluated once per sample.
    """
    return (
        F.when(samples.isNull() | (F.size(samples) == 0), F.lit(None))
        .when(peak == 0, samples)
        .otherwise(F.transform(samples, lambda v: v / peak))
    )


def fft_low_pass_array(x: np.ndarray, cutoff_bin: int) -> np.ndarray:
    """Zeroes every Fourier bin from ``cutoff_bin`` up (mirrored bins too) and keeps the real inverse."""
    spectrum = np.fft.fft(x)
    spectrum[cutoff_bin:] = 0
    return np.real(np.fft.ifft(spectrum))


def fft_low_pass(samples: Column, cutoff_bin: int) -> Column:
    """``fft_low_pass_array`` per clip; NULL or empty samples give NULL. The cutoff is a bin index."""

    @F.pandas_udf(ArrayType(DoubleType()))
    def low_pass(batch: pd.Series) -> pd.Series:
        out = []
        for x in batch:
            if x is None or len(x) == 0:
                out.append(None)
            else:
                out.append(fft_low_pass_array(np.asarray(x, dtype=np.float64), cutoff_bin))
        return pd.Series(out, dtype=object)

    return low_pass(samples)


# Trimming defaults: 60 dB below the loudest frame, frames of 2048 samples every 512.
TOP_DB = 60.0
FRAME_LENGTH = 2048
HOP_LENGTH = 512
AMPLITUDE_FLOOR = 1e-5

TRIM_TYPE = StructType([
    StructField("samples", ArrayType(DoubleType())),
    StructField("start", LongType()),
    StructField("end", LongType()),
])


def trim_bounds(x: np.ndarray, top_db: float, frame_length: int, hop_length: int) -> tuple[int, int]:
    """[start, end) of the samples between the first and last frame within ``top_db`` of the loudest.

    Frames are centred on every ``hop_length``-th sample, the signal zero-padded
    by half a frame on both sides; a frame's level is its RMS in decibels.
    """
    padded = np.pad(x, frame_length // 2)
    n_frames = 1 + (len(padded) - frame_length) // hop_length
    if n_frames <= 0:
        return 0, 0
    windows = np.lib.stride_tricks.sliding_window_view(padded, frame_length)[::hop_length][:n_frames]
    rms = np.sqrt(np.mean(windows ** 2, axis=1))
    level = 20.0 * np.log10(np.maximum(AMPLITUDE_FLOOR, rms))
    reference = 20.0 * np.log10(max(AMPLITUDE_FLOOR, float(rms.max())))
    loud = np.flatnonzero(level - reference > -top_db)
    if loud.size == 0:
        return 0, 0
    start = int(loud[0] * hop_length)
    end = int(min(len(x), (loud[-1] + 1) * hop_length))
    return start, end


def trim_silence(samples: Column, top_db: float = TOP_DB, frame_length: int = FRAME_LENGTH,
                 hop_length: int = HOP_LENGTH) -> Column:
    """The samples with quiet leading and trailing frames cut, and the kept range ``[start, end)``."""

    @F.pandas_udf(TRIM_TYPE)
    def trim(batch: pd.Series) -> pd.DataFrame:
        rows = []
        for x in batch:
            if x is None or len(x) == 0:
                rows.append((None, None, None))
                continue
            arr = np.asarray(x, dtype=np.float64)
            start, end = trim_bounds(arr, top_db, frame_length, hop_length)
            rows.append((arr[start:end], start, end))
        return pd.DataFrame(rows, columns=["samples", "start", "end"])

    return trim(samples)
