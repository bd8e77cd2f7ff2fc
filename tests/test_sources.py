"""Readers and writers, checked by the exact bytes they read and write."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.sources import (
    overwrite_output,
    scan_delimited,
    scan_key_value,
    scan_lines,
    scan_lines_with_offsets,
    scan_sequence_file,
    scan_whole_files,
    write_delimited,
    write_partitioned,
    write_sequence_file,
    write_text,
)


def write_file(folder, name, data: bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def read_parts(folder) -> bytes:
    return b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(folder, "part-*"))))


def test_scan_lines_strips_line_ends(spark, scratch):
    path = write_file(scratch, "a.txt", b"one\r\ntwo\n\nlast")
    assert [r[0] for r in scan_lines(spark, path).collect()] == ["one", "two", "", "last"]


def test_scan_key_value(spark, scratch):
    path = write_file(scratch, "kv.txt", b"k, v,w\nsolo\n")
    assert [tuple(r) for r in scan_key_value(spark, path, sep=",").collect()] == [("k", " v,w"), ("solo", "")]


def test_scan_delimited_types_by_position(spark, scratch):
    path = write_file(scratch, "d.csv", b"1,2,\n3,4,x\n")
    schema = StructType.fromDDL("a int, b int")
    assert [tuple(r) for r in scan_delimited(spark, path, schema).collect()] == [(1, 2), (3, 4)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("data", [b"1,x\n", b"1\n", b"1,\n"])
def test_scan_delimited_fails_on_bad_fields(spark, scratch, data, ansi):
    path = write_file(scratch, "bad.csv", data)
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception):
            scan_delimited(spark, path, StructType.fromDDL("a int, b int")).collect()
        assert scan_delimited(spark, path, StructType.fromDDL("a int, b int")).select("a").collect() == [(1,)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_scan_lines_with_offsets(spark, scratch):
    path = write_file(scratch, "o.txt", "é\r\n\r\nz".encode())
    got = [(r["line_no"], r["offset"], r["value"]) for r in
           scan_lines_with_offsets(spark, path).orderBy("line_no").collect()]
    assert got == [(1, 0, "é"), (2, 4, ""), (3, 6, "z")]


def test_scan_lines_with_offsets_across_splits(spark, scratch):
    lines = [("ü" * (i % 5)) + f"line {i}" for i in range(3000)]
    path = write_file(scratch, "big.txt", ("\n".join(lines) + "\n").encode())
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = scan_lines_with_offsets(spark, path).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    offset = 0
    for i, row in enumerate(got):
        assert (row["line_no"], row["offset"], row["value"]) == (i + 1, offset, lines[i])
        offset += len(lines[i].encode()) + 1
    assert len(got) == len(lines)


def test_scan_whole_files(spark, scratch):
    write_file(scratch, "w1.txt", b"a\nb\n")
    write_file(scratch, "w2.txt", b"c")
    got = sorted((os.path.basename(r[0]), r[1]) for r in scan_whole_files(spark, scratch + "/w*.txt").collect())
    assert got == [("w1.txt", "a\nb\n"), ("w2.txt", "c")]


def test_write_text_writes_plain_fields(spark, scratch):
    df = spark.createDataFrame([("a", None, " b"), ("", "q\"", "")], "x string, y string, z string")
    out = os.path.join(scratch, "t")
    write_text(df, out, ["x", "y", "z"], sort_by=["x"])
    assert read_parts(out) == b'\tq"\t\na\t\t b\n'
    with pytest.raises(Exception):
        write_text(df, out, ["x"])


def test_overwrite_output_replaces_earlier_output(spark, scratch):
    out = os.path.join(scratch, "o")
    overwrite_output(spark.createDataFrame([("old",)], "v string"), out, ["v"])
    overwrite_output(spark.createDataFrame([("new",)], "v string"), out, ["v"])
    assert read_parts(out) == b"new\n"


def test_write_delimited_crlf(spark, scratch):
    out = os.path.join(scratch, "c")
    write_delimited(spark.createDataFrame([("1", None, "x")], "a string, b string, c string"), out, ["a", "b", "c"])
    assert read_parts(out) == b"1,,x\r\n"


def test_write_partitioned_one_folder_per_key_sorted(spark, scratch):
    df = spark.createDataFrame([(2, "b"), (0, "z"), (2, "a"), (0, "c")], "k int, v string")
    out = os.path.join(scratch, "p")
    write_partitioned(df, out, "k", ["v"], sort_by=["v"], partitions=3)
    assert sorted(os.path.basename(d) for d in glob.glob(out + "/k=*")) == ["k=0", "k=2"]
    assert read_parts(out + "/k=0") == b"c\nz\n"
    assert read_parts(out + "/k=2") == b"a\nb\n"


def test_small_groups_have_one_plain_file_each(spark, scratch):
    rows = [("a/b: 1%", 1, "x"), ("a/b: 1%", 1, "y"), ("é", 2, "\r"), (None, 3, "n"), ("", 3, "e")]
    df = spark.createDataFrame(rows, "k string, n int, v string")
    out = os.path.join(scratch, "small")
    write_partitioned(df, out, ["k", "n"], ["v"], sort_by=["v"], small_groups=True)
    got = spark.read.schema("value string, k string, n int").option("lineSep", "\n").text(out)
    assert sorted(map(tuple, got.select("k", "n", "value").collect()), key=repr) == sorted(
        ((k or None, n, v) for k, n, v in rows), key=repr)
    assert read_parts(glob.glob(out + "/k=a*/n=1")[0]) == b"x\ny\n"
    assert [len(os.listdir(d)) for d in sorted(glob.glob(out + "/*/n=[12]"))] == [1, 1]
    with pytest.raises(FileExistsError):
        write_partitioned(df, out, ["k", "n"], ["v"], small_groups=True)


def test_sequence_file_round_trip(spark, scratch):
    df = spark.createDataFrame([("ram", " x,y"), ("", ""), ("b", None)], "key string, value string")
    path = os.path.join(scratch, "s.seq")
    write_sequence_file(df, path)
    got = sorted(tuple(r) for r in scan_sequence_file(spark, path).collect())
    assert got == [("", ""), ("b", ""), ("ram", " x,y")]


def test_text_lines_keep_carriage_returns_when_read_by_line_feed(spark, scratch):
    out = os.path.join(scratch, "cr")
    write_text(spark.createDataFrame([("a", "b\r")], "x string, y string"), out, ["x", "y"])
    got = spark.read.option("lineSep", "\n").text(out).select(F.col("value")).first()[0]
    assert got == "a\tb\r"
