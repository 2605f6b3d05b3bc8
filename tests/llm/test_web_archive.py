"""What was written is read back, by plain and compressed files; all records are made up for the tests."""

import base64
import gzip
import hashlib
from datetime import datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F

from shipflow.llm import web_archive

COLUMNS = "record_id string, record_type string, target_uri string, date timestamp, refers_to string, payload binary"
LONG = b"x\r\n\r\nWARC/1.1\r\n" * 200_000
PAYLOADS = [b"<p>one</p>", b"", None, "Été 日本".encode(), LONG, b"\x1f\x8b\x00", b"<p>one</p>"]


def digest(payload):
    return "sha1:" + base64.b32encode(hashlib.sha1(payload or b"").digest()).decode()


@pytest.fixture
def archive(spark, tmp_path):
    web_archive.register(spark)
    moment = datetime(2026, 3, 5, 6, 7, 8)
    rows = [(f"urn:page:{i}", "response", f"http://made.up/{i}", moment, None, p) for i, p in enumerate(PAYLOADS)]
    rows[-1] = ("urn:page:6", "revisit", None, None, "urn:page:0", PAYLOADS[-1])
    folder = str(tmp_path / "archive")
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.format("warc").mode("append").save(folder)
    return folder


def read(spark, folder, columns=None):
    reader = spark.read.format("warc")
    return (reader.schema(columns) if columns else reader).load(folder)


def test_round_trip(spark, archive):
    found = {r.record_id: r for r in read(spark, archive).collect()}
    assert len(found) == len(PAYLOADS)
    for i, payload in enumerate(PAYLOADS):
        row = found[f"urn:page:{i}"]
        assert (row.payload_bytes, row.payload_digest) == (len(payload or b""), digest(payload))
        assert row.payload == (None if i == 6 else payload or b"")
    assert (found["urn:page:6"].record_type, found["urn:page:6"].refers_to) == ("revisit", "urn:page:0")
    assert found["urn:page:0"].date == datetime(2026, 3, 5, 6, 7, 8)


def test_filters_and_columns_reach_the_reader(spark, archive):
    some = read(spark, archive, "record_id string, payload_bytes bigint").where(F.col("record_id").isin("urn:page:3", "urn:page:4"))
    assert {tuple(r) for r in some.collect()} == {("urn:page:3", len(PAYLOADS[3])), ("urn:page:4", len(LONG))}
    reader = web_archive.WarcReader(archive, web_archive.SCHEMA, 1)
    taken, left = ds.EqualTo(("record_type",), "revisit"), ds.EqualTo(("payload_bytes",), 10)
    assert list(reader.pushFilters([taken, left])) == [left]
    assert read(spark, archive).where("record_type = 'revisit' AND payload_bytes = 10").count() == 1
    assert read(spark, archive, "record_type string").where("record_type = 'request'").count() == 0
    with pytest.raises(Exception, match="no such columns"):
        read(spark, archive, "page string").collect()


def test_appending_adds_records_and_overwriting_is_refused(spark, archive):
    row = spark.createDataFrame([("urn:page:9", "response")], "record_id string, record_type string")
    row.write.format("warc").mode("append").save(archive)
    row.limit(0).write.format("warc").mode("append").save(archive)
    assert read(spark, archive).count() == len(PAYLOADS) + 1
    with pytest.raises(Exception, match="only added to"):
        row.write.format("warc").mode("overwrite").save(archive)


FOREIGN = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Type: application/warc-fields\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://made.up/\r\n  folded\r\nWARC-Date: never\r\n"
    b"Content-Type: application/http\r\nContent-Length: 24\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhello\r\n\r\n"
)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_files_of_other_writers(spark, tmp_path, pack):
    web_archive.register(spark)
    (tmp_path / "a.warc").write_bytes(pack(FOREIGN))
    (tmp_path / "_half").write_bytes(b"left by a writer that stopped")
    (tmp_path / "empty.warc").write_bytes(b"")
    rows = read(spark, str(tmp_path)).select("record_type", "target_uri", "date", "payload").collect()
    assert [tuple(r) for r in rows] == [("warcinfo", None, None, b"a: b"), ("response", "http://made.up/ folded", None, b"hello")]
    (tmp_path / "a.warc").write_bytes(pack(FOREIGN)[:-9])
    with pytest.raises(PythonException, match="ends within"):
        read(spark, str(tmp_path)).collect()


def test_files_are_planned_by_size(tmp_path):
    for i in range(5):
        (tmp_path / f"{i}.warc").write_bytes(b"x" * 10)
    plan = web_archive.WarcReader(f"file://{tmp_path}", web_archive.SCHEMA, 25).partitions()
    assert [len(p.paths) for p in plan] == [2, 2, 1]
    with pytest.raises(FileNotFoundError):
        web_archive.WarcReader(f"file://{tmp_path}/none", web_archive.SCHEMA, 25).partitions()
