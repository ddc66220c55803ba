"""Tests for splitting JSON arrays by byte range. Files are synthetic, many deliberately corrupt."""

import json
import random
import subprocess
import sys
import zlib
from pathlib import Path

import pytest

from offerlake.functions.json_text import is_json_object
from offerlake.sources.folder import Folder
from offerlake.sources.json_arrays import array_elements
from tests.support import rows

# Reads a folder in a session that has a small heap and none of the library's settings.
DEFAULT_SESSION_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from offerlake.sources.json_folder import JsonFolder

settings = {"spark.driver.memory": "512m", "spark.ui.enabled": "false"}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
folder = JsonFolder.read(spark, sys.argv[1])
print(folder.records.select("record_id").distinct().count(), folder.quarantined().count())
"""


def parse_json_objects(content):
    try:
        value = json.loads(content.decode("utf-8-sig"))
    except ValueError:
        return None
    is_valid = isinstance(value, list) and all(isinstance(item, dict) for item in value)
    return value if is_valid else None


@pytest.mark.parametrize("range_bytes", [7, 1 << 20])
def test_validation_and_splitting_match_whole_file_parser(spark, tmp_path, range_bytes):
    rng = random.Random(1)

    def make_record():
        text = "".join(rng.choices('\\\\"",[]{}ż ', k=rng.randrange(6)))
        return rng.choice([{}, {"id": text}, {text: [1, {"a": text}, []]}])

    def make_file_content():
        text = json.dumps(
            [make_record() for _ in range(rng.randrange(4))], ensure_ascii=False
        )
        pos = rng.randrange(len(text) + 1)
        corrupted = (
            text[:pos] + rng.choice(['"', ",", "]", "}", "\\", ""]) + text[pos + 1 :]
        )
        return rng.choice([text, f" {text}\n", corrupted]).encode()

    contents = [
        b"",
        b"[",
        b"]",
        b"[,]",
        b"[{},]",
        b"[][]",
        b"[{}][{}]",
        b"[{}] x",
        b'[{"\xff":1}]',
    ]
    contents += [
        b"\xef\xbb\xbf[ ]",
        b"[" + b" " * 30 + b"]",
        *(make_file_content() for _ in range(120)),
    ]
    contents += [b"[{}]}", b'{"a":1}\n', b'{{"a":1}]', b"[{}]} {[{}]", b"[{}], [{}]"]
    contents.append(
        json.dumps([{"a": [make_record() for _ in range(30)]}, {}]).encode()
    )
    for index, data in enumerate(contents):
        (tmp_path / str(index)).write_bytes(data)
    elements_df = array_elements(
        spark, Folder(spark, str(tmp_path)).files(), range_bytes
    )
    actual = sorted(
        elements_df.withColumn("is_object", is_json_object("body")).collect()
    )

    for index, data in enumerate(contents):
        file_rows = [row for row in actual if row.file_name == str(index)]
        assert [row.position for row in file_rows] == list(range(len(file_rows)))
        is_readable = all(row.is_object for row in file_rows)
        assert (
            [json.loads(row.body) for row in file_rows] if is_readable else None
        ) == parse_json_objects(data)


def test_record_spanning_many_byte_ranges_is_read_intact(spark, tmp_path):
    bodies = [
        '{"id": 1}',
        '{"text": "%s"}' % ("x" * 45_000_000 + "}, {".ljust(45) * 10**6),
        "{}",
    ]
    (tmp_path / "large").write_text(f"[{', '.join(bodies)}]")
    elements_df = array_elements(spark, Folder(spark, str(tmp_path)).files())
    expected = [
        (position, zlib.crc32(body.encode())) for position, body in enumerate(bodies)
    ]
    assert rows(elements_df.selectExpr("position", "crc32(body)")) == expected


def test_file_too_large_for_heap_loads_in_default_session(tmp_path):
    record = b'{"id": "a", "location": {"city": "A", "city": "B"}, "url": "%s"}' % (
        b"x" * 100_000
    )
    (tmp_path / "20260101").mkdir()
    with (tmp_path / "20260101/joinit_20260101_180000.json").open("wb") as file:
        file.writelines([b"[", record, *[b",", record] * 2_999, b"]"])
    # Add two corrupt files: one truncated inside a huge string, and one with two extra quotes.
    with (tmp_path / "20260101/pracuj_20260101_180000.json").open("wb") as file:
        file.writelines([b'[{"url": "', *[b"x" * 100_000] * 3_000])
    with (tmp_path / "20260101/nofluff_20260101_180000.json").open("wb") as file:
        file.writelines([b'[{"id": "a""}', *[b",", record] * 3_000, b', {"id": "a""}]'])
    command = [sys.executable, "-c", DEFAULT_SESSION_SCRIPT, str(tmp_path)]
    proc = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, timeout=600
    )
    assert proc.stdout.split() == [b"3002", b"2"], proc.stderr[-2000:]
