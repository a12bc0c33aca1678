"""End-to-end tests that check each pipeline stage on a synthetic corpus."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from dimwright.llm.byte_bpe import tokenizer_file
from dimwright.llm.queries import BYTE_BPE_FILE
from tests.llm.corpus import replace_random_words, generate_text, with_colliding_columns
from tests.support import assert_rows_equal, make_df_from_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ALPHABETS = {"aa": "aeikmnst", "bb": "oubdgrüz"}


def test_each_stage_produces_expected_output(spark, tmp_path):
    languages = [*ALPHABETS] * 15
    clean_texts = {
        n: generate_text(n, 150 if n else 9000, ALPHABETS[lang])
        for n, lang in enumerate(languages)
    }
    footer = generate_text(-1, 12, ALPHABETS["aa"])
    texts = {
        n: f"{text}\n{footer}" if n < 8 else text for n, text in clean_texts.items()
    }
    texts |= {
        30: clean_texts[10],
        31: replace_random_words(clean_texts[11], 1, 1),
        32: f"{footer}\n \n{footer}",
    }
    texts |= {40: None, 41: "", 42: "1 + 1 = 2"}
    rows = [
        (n, text, languages[n % 2] if n != 9 else None, None, 0)
        for n, text in texts.items()
    ]
    rows += [rows[12], (None, clean_texts[14], "aa", None, None)]
    input_df = with_colliding_columns(
        make_df_from_tuples(spark, DOCUMENTS_SCHEMA, rows)
    )
    input_df.write.parquet(f"{tmp_path}/documents.parquet")

    chunks = corpus_pipeline.run(
        spark, str(tmp_path), output_dir=f"{tmp_path}/out"
    ).collect()

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(stage_df.dtypes == input_df.dtypes for stage_df in stage_dfs[:-1])
    assert_rows_equal(
        stage_dfs[0], input_df.filter("coalesce(doc_id, 0) < 40").collect()
    )
    retained_docs = [
        *(clean_texts | {0: texts[0]}).items(),
        (12, clean_texts[12]),
        (None, clean_texts[14]),
    ]
    assert stage_dfs[1].count() == len(retained_docs) + 2
    expected = [
        (doc_id, text, len(text), "score", "n_lines") for doc_id, text in retained_docs
    ]
    assert_rows_equal(
        stage_dfs[2].select("doc_id", "text", "n_chars", "score", "n_lines"), expected
    )
    assert sum(chunk.start == 0 for chunk in chunks) == len(retained_docs)
    longest_doc_chunks = sorted(
        (chunk.start, chunk.token_ids) for chunk in chunks if chunk.doc_id == 0
    )
    token_ids = np.frombuffer(
        b"".join(tokens for _, tokens in longest_doc_chunks), "<u4"
    ).tolist()
    assert (
        Tokenizer.from_file(str(tokenizer_file(BYTE_BPE_FILE))).decode(token_ids[:-1])
        == texts[0]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_df_from_tuples(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
