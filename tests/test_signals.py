import numpy as np
from pyspark.sql import functions as F

from oracle import assert_matches_sql
from tierkit.functions.signals import FRAME_LENGTH, HOP_LENGTH, TOP_DB, fft_low_pass, trim_bounds, trim_silence
from tierkit.plans import signals


def direct_low_pass(x, c):
    n = len(x)
    t = np.arange(n)
    out = np.zeros(n)
    for k in range(min(c, n)):
        xk = np.sum(x * np.exp(-2j * np.pi * k * t / n))
        out += np.real(xk * np.exp(2j * np.pi * k * t / n)) / n
    return out


def test_normalize_matches_sql(spark, data_dir):
    assert_matches_sql(signals.signal_normalize(spark, data_dir), signals.SIGNAL_NORMALIZE_SQL, data_dir)


def test_fft_cut_matches_the_direct_transform(spark, data_dir):
    rng = np.random.default_rng(7)
    cases = [rng.normal(size=n).tolist() for n in (1, 5, 64, 257)] + [[0.0] * 10, None, []]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, x array<double>")
    for cutoff in (0, 3, 100, 1000):
        got = {r.i: r.y for r in df.select("i", fft_low_pass(F.col("x"), cutoff).alias("y")).collect()}
        for i, x in enumerate(cases):
            if not x:
                assert got[i] is None
            else:
                assert np.allclose(got[i], direct_low_pass(np.array(x), cutoff), rtol=1e-6, atol=1e-9)
    clips = signals.signal_fft_cut(spark, data_dir).collect()
    raw = {r.clip_id: r.channels for r in spark.read.parquet(f"{data_dir}/clips.parquet").collect()}
    for r in clips:
        x = raw[r.clip_id][0] if raw[r.clip_id] else None
        if not x:
            assert r.samples is None
        elif len(x) <= 1500:
            assert np.allclose(r.samples, direct_low_pass(np.array(x, dtype=np.float64), 100), rtol=1e-6, atol=1e-9)


def brute_trim(x, top_db=TOP_DB, frame=FRAME_LENGTH, hop=HOP_LENGTH):
    padded = [0.0] * (frame // 2) + list(x) + [0.0] * (frame // 2)
    levels = []
    start = 0
    while start + frame <= len(padded):
        window = padded[start:start + frame]
        levels.append((sum(v * v for v in window) / frame) ** 0.5)
        start += hop
    if not levels:
        return 0, 0
    ref = 20 * np.log10(max(1e-5, max(levels)))
    loud = [i for i, lv in enumerate(levels) if 20 * np.log10(max(1e-5, lv)) - ref > -top_db]
    if not loud:
        return 0, 0
    return loud[0] * hop, min(len(x), (loud[-1] + 1) * hop)


def test_trim_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    quiet = np.concatenate([rng.normal(scale=1e-6, size=5000), rng.normal(size=3000), np.zeros(4000)])
    cases = [quiet.tolist(), [0.0] * 3000, [0.5] * 10, rng.normal(size=700).tolist(), None, []]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, x array<double>")
    got = {r.i: r.t for r in df.select("i", trim_silence(F.col("x")).alias("t")).collect()}
    for i, x in enumerate(cases):
        if not x:
            assert got[i].samples is None
            continue
        start, end = brute_trim(x)
        assert (got[i].start, got[i].end) == (start, end) == trim_bounds(np.array(x), TOP_DB, FRAME_LENGTH, HOP_LENGTH)
        assert got[i].samples == x[start:end]
    assert 5000 - FRAME_LENGTH < got[0].start < 5000 < 8000 < got[0].end <= 8000 + FRAME_LENGTH
