"""WARC archive and fixity tests. Pages are synthetic, and files are deliberately corrupted."""

import gzip
import hashlib
import re
import shutil

import pytest
from pyspark.sql import functions as F

from kerbline.llm.fixity import (
    audit_replicas,
    build_merkle_trees,
    find_mismatched_nodes,
)
from kerbline.llm.warc import catalog_files, read_warc, write_warc
from tests.builders import make_df
from tests.llm.corpora import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture
def archive(spark, tmp_path):
    pages = make_df(
        spark,
        [(n, f"http://example.com/{n}", f"<p>{n}</p>") for n in range(100)],
        PAGES_SCHEMA,
    ).coalesce(1)
    replicas = {name: str(tmp_path / name) for name in ("east", "west")}
    return (
        write_warc(
            pages, list(replicas.values()), str(tmp_path / "catalog"), file_bytes=10_000
        ),
        replicas,
    )


def corrupt_byte(path, offset):
    data = bytearray(path.read_bytes())
    data[offset] ^= 1
    path.write_bytes(data)


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [(1, None, None), (None, "", ""), (3, "u", "x" * 5_000_000)]
    rows += [(2, "http://é/", "a\r\n\r\nWARC/1.1\r\n𝄞")] * 2
    pages = make_df(spark, [*rows, (4, "a b\r\nX: y", "z")], PAGES_SCHEMA).withColumns(
        {"file": F.lit(1), "offset": F.lit("")}
    )
    catalog = write_warc(pages, [f"{tmp_path}/a b"], f"{tmp_path}/catalog")
    assert_same_rows(
        read_warc(catalog, f"{tmp_path}/a b").collect(),
        [*rows, (4, "a%20b%0D%0AX:%20y", "z")],
    )
    assert (
        audit_replicas(catalog.union(catalog), {"only": f"{tmp_path}/a b"}).collect()
        == []
    )


def test_files_are_standard_gzip_with_valid_record_framing(archive, tmp_path):
    n_records = 0
    for path in (tmp_path / "east").iterdir():
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header = re.match(
                rb"WARC/1.1\r\n(?s:.*?)sha256:(\w+)\r\n(?s:.*?)Content-Length: (\d+)\r\n\r\n",
                remaining,
            )
            end = header.end() + int(header[2])
            assert (
                hashlib.sha256(remaining[header.end() : end]).hexdigest()
                == header[1].decode()
            )
            assert remaining[end : end + 4] == b"\r\n\r\n"
            remaining = remaining[end + 4 :]
            n_records = n_records + 1
    assert n_records == 100


def test_catalog_of_existing_files_matches_writer_catalog(spark, archive, tmp_path):
    catalog, replicas = archive
    warcinfo = gzip.compress(
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    (tmp_path / "east" / "other tool.warc.gz").write_bytes(warcinfo)
    rebuilt_catalog = catalog_files(spark, replicas["east"], f"{tmp_path}/found")
    warcinfo_entry = (
        "other tool.warc.gz",
        0,
        0,
        len(warcinfo),
        hashlib.sha256(warcinfo).digest(),
    )
    assert_same_rows(
        rebuilt_catalog.drop("page_id").collect(),
        [*catalog.drop("page_id").collect(), warcinfo_entry],
    )
    assert (
        read_warc(rebuilt_catalog, replicas["east"]).where("html IS NOT NULL").count()
        == 100
    )


def test_audit_locates_bit_flips_truncation_trailing_bytes_and_missing_files(
    archive, tmp_path
):
    catalog, replicas = archive
    entries = catalog.orderBy("file", "offset").collect()
    first_entries, second_entries, *_, last_entries = (
        [entry for entry in entries if entry.file == name]
        for name in sorted({entry.file for entry in entries})
    )
    shutil.copytree(
        replicas["east"],
        tmp_path / "partial",
        ignore=shutil.ignore_patterns(last_entries[0].file),
    )
    for name in ("east", "west", "partial"):
        corrupt_byte(tmp_path / name / first_entries[0].file, 0)
    corrupt_byte(
        tmp_path / "west" / first_entries[0].file,
        first_entries[17].offset + first_entries[17].length - 1,
    )
    east_path, west_path = (
        tmp_path / name / second_entries[0].file for name in replicas
    )
    west_path.write_bytes(west_path.read_bytes()[: second_entries[-2].offset + 5])
    east_path.write_bytes(east_path.read_bytes() + b"more")

    corrupted_entries = [
        (first_entries[0], ["east", "partial", "west"]),
        *((entry, ["west"]) for entry in (first_entries[17], *second_entries[-2:])),
    ]
    corrupted_entries += [(entry, ["partial"]) for entry in last_entries]
    expected = [
        (entry.file, entry.offset, entry.length, replica_names)
        for entry, replica_names in corrupted_entries
    ]
    expected.append(
        (
            second_entries[0].file,
            second_entries[-1].offset + second_entries[-1].length,
            4,
            ["east"],
        )
    )
    assert_same_rows(
        audit_replicas(
            catalog, {**replicas, "partial": f"{tmp_path}/partial"}, fanout=3
        ).collect(),
        expected,
    )


def test_merkle_diff_follows_single_path_to_corrupted_record(archive, tmp_path):
    catalog, replicas = archive
    target_entry = catalog.where("page_id = 13").first()
    corrupt_byte(tmp_path / "west" / target_entry.file, target_entry.offset + 20)
    reference_trees = build_merkle_trees(catalog, None, fanout=4).withColumn(
        "replica", F.lit(None).cast("string")
    )
    west_trees = build_merkle_trees(catalog, replicas["west"], fanout=4).withColumn(
        "replica", F.lit("west")
    )
    mismatched_nodes = find_mismatched_nodes(
        reference_trees.union(west_trees), fanout=4
    ).orderBy("depth")
    assert mismatched_nodes.select("node", "is_leaf").collect() == [
        (0, False),
        (0, False),
        (3, False),
        (13, True),
    ]


def test_empty_input_produces_valid_empty_archive(spark, tmp_path):
    catalog = write_warc(
        make_df(spark, [], PAGES_SCHEMA), [f"{tmp_path}/only"], f"{tmp_path}/catalog"
    )
    assert read_warc(catalog, f"{tmp_path}/only").collect() == []
    assert audit_replicas(catalog, {"only": f"{tmp_path}/only"}).collect() == []
