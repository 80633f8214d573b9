"""Further ECG training sets: sizes of the splits and strides of the windows."""

from __future__ import annotations

import math

from sensorspark.plans import ecg
from sensorspark.sources import records


def test_presets_split_records_and_keep_strides(spark, sf001, tmp_path):
    windows = ecg.signal_dataset_presets(spark, sf001, out_dir=str(tmp_path))
    rows = windows.select("preset", "record_id", "split", "label", "start").collect()
    codes = {r.record_id: r.code for r in records.labelled_records(spark, sf001, listed=True)
             .where("size(signal) > 3000").select("record_id", "code").collect()}
    for preset, (classes, strides) in ecg.PRESETS.items():
        mine = [r for r in rows if r.preset == preset]
        assert {r.record_id for r in mine} == {i for i, c in codes.items() if classes[c] is not None}
        assert all(r.label == classes[codes[r.record_id]] and r.start % strides[r.label] == 0 for r in mine)
        assert len({(r.record_id, r.split) for r in mine}) == len({r.record_id for r in mine})
        held = {r.record_id for r in mine if r.split != "train"}
        assert len(held) <= math.ceil((0.2 if preset == "validated" else 0.1) * len(codes)) + 1
    assert windows.where("size(window) != 3000").isEmpty()


def test_windows_are_written_without_sorting_or_repeating_them(spark, sf001, tmp_path):
    """Stored windows take a fraction of their samples' size, and old folders do not outlive a new run."""
    (tmp_path / "windows" / "shard=99" / "split=train").mkdir(parents=True)
    for build in (ecg.prepare_signal_dataset, ecg.signal_dataset_presets, ecg.sharded_signal_dataset):
        windows = build(spark, sf001, out_dir=str(tmp_path))
        samples = windows.count() * ecg.WINDOW_SIZE * 8
        stored = sum(f.stat().st_size for f in (tmp_path / "windows").rglob("*.parquet"))
        assert 0 < stored < samples / 10
    assert not (tmp_path / "windows" / "shard=99").exists()
