"""Fixity tests using synthetic pages and deliberately corrupted WARC archives."""

import base64
import gzip
import hashlib
import io
import shutil
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from tallyward.llm.fixity import (
    audit_replicas,
    build_merkle_forest,
    find_mismatched_ranges,
    locate_damage,
)
from tallyward.llm.warc import read_warc, scan_records, write_warc
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose
from tests.support.compare import to_multiset
from tests.support.tables import create_dataframe

PAGE_SCHEMA = "page_id bigint, url string, html string"
DATE = "2024-12-31T00:00:00Z"


def leaves(spark, hashes_by_replica):
    """Build 10-byte records for each replica, one per hash character. "?" is unreadable and "-" is missing."""
    rows = [
        (replica, 10 * i, char)
        for replica, hashes in hashes_by_replica.items()
        for i, char in enumerate(hashes)
    ]
    return (
        create_dataframe(spark, "replica string, offset bigint, record_id string", rows)
        .filter("record_id != '-'")
        .selectExpr(
            "*",
            "'f' as file",
            "10 as length",
            "binary(record_id) as sha256",
            "record_id != '?' as intact",
        )
        .withColumn("url", lit("u"))
    )


@pytest.mark.parametrize("compress", [True, False])
def test_warc_round_trip_preserves_pages(spark, dice, tmp_path, compress):
    nested_warc = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    rows = [
        (i, f"http://example.org/{i}", html)
        for i, html in enumerate(
            [generate_prose(dice, 60_000), nested_warc, *EDGE_CASE_TEXTS]
        )
    ]
    rows += [
        rows[1],
        (None, None, "no url"),
        (1, "http://example.org/a b\r\n", "spaces"),
    ]
    pages = (
        create_dataframe(spark, PAGE_SCHEMA, rows)
        .coalesce(2)
        .selectExpr("*", "1 as file", "2 as payload")
    )

    files = write_warc(pages, str(tmp_path), DATE, compress, file_bytes=2000).collect()

    escaped_urls = {
        None: "",
        "http://example.org/a b\r\n": "http://example.org/a%20b%0D%0A",
    }
    assert {row.file: row.bytes for row in files} == {
        path.name: path.stat().st_size for path in tmp_path.iterdir()
    }
    assert len(files) > 2 and sum(row.records for row in files) == len(rows)
    assert to_multiset(
        read_warc(spark, str(tmp_path)).select("intact", "url", "payload")
    ) == Counter(
        (True, escaped_urls.get(url, url), (html or "").encode())
        for _, url, html in rows
    )


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
def test_bit_flip_changes_only_affected_record_hash(pack):
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    record = pack(
        b"WARC/1.0\r\nWARC-Block-Digest: sha1:"
        + digest
        + b"\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    )
    originals = list(scan_records(io.BytesIO(record * 3), pack is gzip.compress))

    for offset in range(len(record), 2 * len(record)):
        data = bytearray(record * 3)
        data[offset] ^= 0x10
        first, corrupted, last = scan_records(io.BytesIO(data), pack is gzip.compress)
        assert (
            [first, last] == originals[::2]
            and corrupted["sha256"] != originals[1]["sha256"]
            and corrupted["length"] == len(record)
        )
        assert corrupted.get("payload", b"body") == originals[1]["payload"] == b"body"


def test_audit_reports_exactly_the_corrupted_and_missing_records(spark, dice, tmp_path):
    pages = create_dataframe(
        spark,
        PAGE_SCHEMA,
        [(i, f"http://example.org/{i}", generate_prose(dice, 30)) for i in range(160)],
    )
    home = tmp_path / "home"
    mirror = tmp_path / "mirror site"
    write_warc(pages.repartition(4), str(home), DATE)
    shutil.copytree(home, mirror)
    corrupted, truncated, emptied, _ = sorted(path.name for path in home.iterdir())
    records = {
        name: list(scan_records(io.BytesIO((home / name).read_bytes()), True))
        for name in (corrupted, truncated, emptied)
    }
    data = bytearray((home / corrupted).read_bytes())
    data[records[corrupted][17]["offset"] + 100] ^= 1
    (home / corrupted).write_bytes(data)
    (mirror / truncated).write_bytes(
        (home / truncated).read_bytes()[: records[truncated][-2]["offset"] + 5]
    )
    (mirror / emptied).write_bytes(b"")

    findings = audit_replicas(
        spark, {"home": str(home), "mirror": str(mirror)}, range_bytes=2000, fanout=4
    )

    expected = [
        ("home", corrupted, records[corrupted][17], "unreadable"),
        ("mirror", truncated, records[truncated][-2], "unreadable"),
    ]
    expected += [("mirror", truncated, records[truncated][-1], "missing")]
    expected += [("mirror", emptied, record, "missing") for record in records[emptied]]
    assert to_multiset(
        findings.selectExpr(
            "replica", "file", "offset", "url", "finding", "repair_from != replica"
        )
    ) == Counter(
        (replica, name, record["offset"], record["url"], finding, True)
        for replica, name, record, finding in expected
    )


def test_conflicting_intact_records_are_classified_by_majority_vote(spark):
    forest = build_merkle_forest(
        leaves(spark, {"a": "kxp-?m", "b": "kxq-?m", "c": "kyrzn-"}), range_bytes=30
    )

    assert sorted(
        locate_damage(forest, list("abc"))
        .select("offset", "replica", "finding")
        .collect()
    ) == [
        (10, "c", "altered"),
        *((20, replica, "disputed") for replica in "abc"),
        (30, "c", "extra"),
        *((40, replica, "unreadable") for replica in "ab"),
        (50, "c", "missing"),
    ]


def test_merkle_traversal_skips_subtrees_with_matching_hashes(spark):
    forest = build_merkle_forest(
        leaves(spark, {"a": "wxyz", "b": "wxyZ"}), range_bytes=10, fanout=2
    )
    tampered_nodes = forest.nodes.withColumn(
        "sha256", expr("if(level = 0 and node = 0, binary(replica), sha256)")
    )

    assert forest.height == 2 and find_mismatched_ranges(
        forest._replace(nodes=tampered_nodes), 2
    ).collect() == [("f", 3)]


def test_empty_input_produces_empty_archive_without_findings(spark, tmp_path):
    archive_dir = str(tmp_path / "empty")

    assert (
        write_warc(create_dataframe(spark, PAGE_SCHEMA, []), archive_dir, DATE).count()
        == 0
    )
    assert (
        audit_replicas(spark, {"home": archive_dir, "mirror": archive_dir}).count() == 0
    )


def test_existing_archive_is_not_overwritten(spark, tmp_path):
    (tmp_path / "crawl-00000-00000.warc.gz").write_bytes(b"kept")

    with pytest.raises(FileExistsError):
        write_warc(
            create_dataframe(spark, PAGE_SCHEMA, [(1, "http://example.org", "new")]),
            str(tmp_path),
            DATE,
        )
