"""Raw ECG uploads and one-value-per-line files, on small files made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from sensorspark.sources.lines import align_prediction_files
from sensorspark.sources.uploads import decode_uploads, first_row


def matrix(name: str, values, kind: int = 30) -> bytes:
    values = np.asarray(values, {30: "<i2", 0: "<f8"}[kind])
    header = np.array([kind, *values.shape, 0, len(name) + 1], "<i4").tobytes()
    return header + name.encode() + b"\0" + values.tobytes(order="F")


def test_first_row_of_the_named_matrix():
    val = matrix("val", [[1, 2, 3], [7, 8, 9]])
    assert first_row(val).tolist() == [1, 2, 3]
    assert first_row(matrix("gain", [[0.5]], 0) + val).tolist() == [1, 2, 3]
    assert first_row(matrix("val", [[1.5, -2.5]], 0)).tolist() == [1.5, -2.5]


@pytest.mark.parametrize("content", [
    None, b"", b"abc", matrix("val", [[1, 2, 3]])[:-1], matrix("gain", [[1]]), matrix("val", np.zeros((1, 0))),
    matrix("val", [[1, 2]]) + matrix("gain", [[1, 2]])[:-1], np.full(9, -5, "<i4").tobytes()])
def test_unusable_files(content):
    assert first_row(content) is None


def test_uploads_find_labels_by_name(spark):
    good = matrix("val", [[5, 6]])
    files = [("a/RECORDS", b"r1\n r2 \r\n\nr3\nr3\nr4\nr5"), ("a/REFERENCE.csv", b"r2,N\nr1, A\nr3,?\nr4,O\nr4,N"),
             ("a/r1.mat", good), ("a/r1.mat", good), ("a/r2.mat", good[:-1]), ("a/r3.mat", good),
             ("a/r4.mat", good), ("a/r9.mat", good), ("b/RECORDS", b"r1"), (None, None), ("b/x", None)]
    records, unlisted = decode_uploads(spark.createDataFrame(files, "path string, content binary"))
    got = {(r.folder, r.record_id): (r.label, r.signal, r.status) for r in records.collect()}
    assert got == {("a", "r1"): ("A", [5.0, 6.0], "ok"), ("a", "r2"): ("N", None, "corrupt"),
                   ("a", "r3"): (None, [5.0, 6.0], "unlabelled"), ("a", "r4"): (None, [5.0, 6.0], "unlabelled"),
                   ("a", "r5"): (None, None, "missing"), ("b", "r1"): (None, None, "missing")}
    assert [tuple(r) for r in unlisted.collect()] == [("a", "r9")]


def test_lines_return_to_their_windows_over_many_splits(spark, tmp_path):
    n = 3000
    windows = spark.range(n).selectExpr("id * 7 as window_id").repartition(5)
    files = {name: str(tmp_path / name) for name in ("binary", "base", "specialist", "confidence")}
    value = {"binary": lambda i: i % 2, "base": lambda i: i, "specialist": lambda i: i % 3,
             "confidence": lambda i: "NA" if i % 5 == 0 else f"{i / n:.4f}"}
    for name, path in files.items():
        with open(path, "w") as out:
            out.write("\n".join(str(value[name](i)) for i in range(n)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = align_prediction_files(windows, files).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [tuple(r) for r in rows] == [
        (i + 1, 7 * i, i % 2, i, [0, 4, 5][i % 3], None if i % 5 == 0 else round(i / n, 4)) for i in range(n)]
    with open(files["base"], "a") as out:
        out.write("\n1")
    with pytest.raises(ValueError, match="3001 lines"):
        align_prediction_files(windows, files)
