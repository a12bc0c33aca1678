"""Test block-wise separator scans against a reference that splits whole files."""

from __future__ import annotations

import numpy as np
import pytest

from dimwright import cli
from dimwright.llm.token_counts import count_tokens, list_token_files
from tests.llm.corpus import with_colliding_columns
from tests.support import assert_rows_equal, make_df_from_tuples

END = 257


def reference_document_spans(path, tokens):
    ends = [position for position, token in enumerate(tokens) if token == END]
    if tokens and tokens[-1] != END:
        ends.append(len(tokens))
    for doc_index, (prev_end, end) in enumerate(zip([-1, *ends], ends)):
        yield path, doc_index, prev_end + 1, end - prev_end - 1, end < len(tokens)


@pytest.mark.parametrize(
    ("token_type", "block_tokens"), [("<u2", 1), ("<u2", 8), (">u4", 7), ("<i4", 2**21)]
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, token_type, block_tokens
):
    files = {
        "random.bin": np.random.default_rng(0).integers(END - 6, END + 6, 500).tolist(),
        "sub/_long.bin": [END, *[1] * 200, END, END, 2, 2],
        "aligned.bin": [*[1] * 7, END] * 4,
        "straddling bytes.bin": [256, 1, 256, 1],
        "empty.bin": [],
    }
    (tmp_path / "sub").mkdir()
    (tmp_path / "notes.txt").write_text("no tokens")
    for name, tokens in files.items():
        np.array(tokens, token_type).tofile(tmp_path / name)
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)),
        END,
        token_type=token_type,
        block_tokens=block_tokens,
        section_blocks=3,
    )
    assert_rows_equal(
        counts_df.drop("root"),
        [row for file in files.items() for row in reference_document_spans(*file)],
    )


def test_handles_truncated_files_and_duplicate_or_null_paths(spark, tmp_path):
    # Both files are truncated mid-token; the corruption is synthetic.
    (tmp_path / "cut").write_bytes(np.array([5, END], "<u2").tobytes() + b"\x01")
    (tmp_path / "stub").write_bytes(b"\x01")
    names = ["cut", "cut", "stub", None]
    files_df = make_df_from_tuples(
        spark, "root string, path string", [(str(tmp_path), name) for name in names]
    )
    assert_rows_equal(
        count_tokens(with_colliding_columns(files_df), END, block_tokens=2).drop(
            "root"
        ),
        [("cut", 0, 0, 1, True), ("cut", 1, 2, 0, False), ("stub", 0, 0, 0, False)],
    )


def test_handles_empty_directory_and_rejects_out_of_range_separator(spark, tmp_path):
    files_df = list_token_files(spark, str(tmp_path))
    assert count_tokens(files_df, END).collect() == []
    with pytest.raises(ValueError, match="70000"):
        count_tokens(files_df, 70_000)


def test_cli_indexes_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    np.array([4, 4, 9], "<u2").tofile(tmp_path / "a.bin")
    output_path = str(tmp_path / "index")
    cli.main(
        ["token_file_index", str(tmp_path), "--separator", "9", "--save", output_path],
        ["llm"],
    )
    assert_rows_equal(spark.read.parquet(output_path), [("a.bin", 0, 0, 2, True)])
