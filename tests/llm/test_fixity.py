"""Tests for fixity audits, using synthetic archives and simulated corruption."""

from __future__ import annotations

import gzip
from base64 import b32encode
from hashlib import sha1, sha256
from itertools import accumulate
from random import Random

import pytest

from dimwright.llm import queries
from dimwright.llm.file_blocks import list_matching_files
from dimwright.llm.fixity import audit_replicas, build_forest, differing_records
from dimwright.llm.warc import WARC_FILE_PATTERN, hash_records
from tests.llm.corpus import with_colliding_columns
from tests.support import assert_rows_equal, make_df_from_tuples

LAYOUT = {"leaf_bytes": 512, "fan_out": 8, "block_bytes": 3000}
REPORT_COLUMNS = ["path", "offset", "replica", "verdict", "target_uri"]


def record(number: int, size: int = 100) -> bytes:
    block = Random(number).randbytes(size)
    header = (
        f"WARC/1.0\r\nWARC-Target-URI: page:{number:03d}\r\nContent-Length: {size}\r\n"
        f"WARC-Block-Digest: sha1:{b32encode(sha1(block).digest()).decode()}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def zipped(plain: bytes) -> bytes:
    return gzip.compress(plain, mtime=0)


def flip_bit(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def write_replicas(tmp_path, **files_by_replica) -> dict[str, str]:
    for replica, files in files_by_replica.items():
        (tmp_path / replica).mkdir()
        for name, content in files.items():
            (tmp_path / replica / name).write_bytes(content)
    return {replica: str(tmp_path / replica) for replica in files_by_replica}


@pytest.mark.parametrize("block_bytes", [len(record(0)) * 20, 2**25])
def test_record_hashes_are_independent_of_block_boundaries(
    spark, tmp_path, block_bytes
):
    records = [
        *map(record, range(50)),
        record(50, 0),
        record(51, 2_500_000),
        record(1),
        record(1),
    ]
    files = {
        "a.warc": records,
        "b.WARC.gz": [b"junk", *map(zipped, records)],
        "c.warc": [b""],
    }
    (root,) = write_replicas(
        tmp_path, only={n: b"".join(parts) for n, parts in files.items()}
    ).values()
    paths = [*files, "a.warc", None]
    files_df = with_colliding_columns(
        make_df_from_tuples(
            spark, "root string, path string", [(root, path) for path in paths]
        )
    )
    assert_rows_equal(
        hash_records(files_df, block_bytes).drop("root"),
        [
            (name, offset, len(part), sha256(part).digest())
            for name, parts in files.items()
            for offset, part in zip(accumulate(map(len, parts), initial=0), parts)
        ],
    )


def test_audit_locates_each_corruption_type(spark, tmp_path):
    records = [record(number) for number in range(40)]
    record_size = len(record(0))
    archive = b"".join(records)
    members = list(map(zipped, records))
    compressed = b"".join(members)
    corrupt_member_offset = len(b"".join(members[:7]))
    intact_files = dict.fromkeys(
        ["same.warc", "flip.warc", "cut.warc", "gap.warc", "head.warc"], archive
    )
    intact_files |= {
        "zip.warc.gz": compressed,
        "swap.warc": records[0],
        "lost.warc": records[5],
    }
    damaged_files = {
        "same.warc": archive,
        "flip.warc": flip_bit(archive, 21 * record_size - 10),
        "cut.warc": archive[: 39 * record_size - 10],
        "gap.warc": b"".join(records[:37] + records[38:]),
        "head.warc": flip_bit(archive, 3 * record_size),
        "zip.warc.gz": flip_bit(
            compressed, corrupt_member_offset + len(members[7]) - 6
        ),
        "swap.warc": records[1],
        "other.txt": b"no archive",
    }
    report_df = audit_replicas(
        spark, write_replicas(tmp_path, good=intact_files, bad=damaged_files), **LAYOUT
    )

    def make_expected_rows(
        path, number, good_verdict, bad_verdict, offset=None, bad_number=None
    ):
        location = path, number * record_size if offset is None else offset
        yield *location, "good", good_verdict, f"page:{number:03d}"
        if bad_verdict:
            yield *location, "bad", bad_verdict, f"page:{bad_number or number:03d}"

    assert_rows_equal(
        report_df.select(*REPORT_COLUMNS),
        [
            *make_expected_rows("flip.warc", 20, "intact", "corrupt"),
            *make_expected_rows("cut.warc", 38, "intact", "corrupt"),
            *make_expected_rows("cut.warc", 39, "intact", "missing"),
            *make_expected_rows("gap.warc", 37, "intact", "moved", bad_number=38),
            *make_expected_rows("gap.warc", 38, "moved", "moved", bad_number=39),
            *make_expected_rows("gap.warc", 39, "moved", None),
            *make_expected_rows("head.warc", 2, "intact", "corrupt"),
            *make_expected_rows("head.warc", 3, "intact", "missing"),
            *make_expected_rows(
                "zip.warc.gz", 7, "intact", "corrupt", corrupt_member_offset
            ),
            *make_expected_rows("swap.warc", 0, "disputed", "disputed", bad_number=1),
            *make_expected_rows("lost.warc", 5, "intact", "missing", 0),
        ],
    )


def test_tampered_record_with_valid_digest_is_outvoted_and_empty_file_is_corrupt(
    spark, tmp_path
):
    original, tampered = (
        {"a.warc.gz": zipped(record(number, 2_500_000))} for number in (1, 2)
    )
    replica_dirs = write_replicas(
        tmp_path, x=original, y=original, z=tampered, hollow={"a.warc.gz": b""}
    )
    assert_rows_equal(
        audit_replicas(spark, replica_dirs).select("replica", "verdict"),
        [("x", "intact"), ("y", "intact"), ("z", "outvoted"), ("hollow", "corrupt")],
    )


def test_merkle_roots_are_independent_and_matching_subtrees_are_skipped(
    spark, tmp_path
):
    small, large = (b"".join(map(record, range(count))) for count in (5, 100))
    replica_dirs = write_replicas(
        tmp_path, x={"a.warc": small}, y={"a.warc": small, "b.warc": large}
    )
    x_files_df, y_files_df = (
        list_matching_files(spark, root, WARC_FILE_PATTERN)
        for root in replica_dirs.values()
    )
    x_forest = build_forest(x_files_df, **LAYOUT)
    full_forest = build_forest(x_files_df.union(y_files_df), **LAYOUT)
    assert len(x_forest.levels) < len(full_forest.levels)
    roots_df = full_forest.roots.filter("path = 'a.warc'").select("digest")
    assert_rows_equal(roots_df, x_forest.roots.select("digest").collect() * 2)
    # Drop one replica's records so that comparing below matching roots would report them as missing.
    partial_forest = full_forest._replace(
        records=full_forest.records.filter("root LIKE '%/y'")
    )
    assert_rows_equal(
        differing_records(partial_forest, 2).select("path"), [("b.warc",)] * 100
    )


def test_empty_replicas_match_and_single_replica_is_rejected(spark, tmp_path):
    replica_dirs = write_replicas(tmp_path, x={}, y={})
    assert queries.archive_damage(spark, str(tmp_path)).collect() == []
    with pytest.raises(ValueError, match="two replicas"):
        audit_replicas(spark, {"x": replica_dirs["x"], "again": replica_dirs["x"]})
