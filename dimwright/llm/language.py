"""Language identification using a byte-level neural network trained on labelled documents."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from dimwright.functions.sql import map_lookup
from dimwright.llm.arrays import lengths_to_offsets, find_runs, unpack_binaries
from dimwright.llm.byte_network import (
    WINDOW_BYTES,
    ByteNetwork,
    extract_windows,
    train_network,
)
from dimwright.llm.frames import repartition_if_small

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_LETTER = r"\p{L}"
_EXCERPT_BYTES = 1024
_WINDOWS_AT_A_TIME = 2048


class LanguageModel(NamedTuple):
    """The language labels and trained network. The network is None without training data."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Predict each text's language and probability, as a length-weighted mean over windows."""
        data, offsets = unpack_binaries(texts)
        sizes = np.diff(offsets)
        window_offsets = lengths_to_offsets(-(-sizes // WINDOW_BYTES))
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        for start in range(
            0, window_offsets[-1] if self.languages else 0, _WINDOWS_AT_A_TIME
        ):
            window_ids = np.arange(
                start, min(start + _WINDOWS_AT_A_TIME, window_offsets[-1])
            )
            row_ids = np.searchsorted(window_offsets, window_ids, side="right") - 1
            byte_starts = (
                offsets[row_ids] + (window_ids - window_offsets[row_ids]) * WINDOW_BYTES
            )
            lengths = np.minimum(offsets[row_ids + 1] - byte_starts, WINDOW_BYTES)
            probabilities = self.network.probabilities(
                extract_windows(data, byte_starts, lengths)
            )
            runs, _ = find_runs(row_ids)
            scores[row_ids[runs], 1:] += np.add.reduceat(
                probabilities * lengths[:, None], runs
            )
        labels = np.array([UNDETERMINED, *self.languages], object)
        return labels[scores.argmax(axis=1)], (
            scores.max(axis=1) / np.maximum(sizes, 1)
        ).round(4)


def _sample_excerpts(labelled_df: DataFrame, sample_size: int, seed: int) -> pa.Table:
    """Sample excerpts from distinct texts, stratified by language with an equal quota for each."""
    labelled_df = labelled_df.select("lang", "text").filter("lang IS NOT NULL")
    counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(counts) > min(MAX_LANGUAGES, sample_size):
        raise ValueError(f"lang has more than {min(MAX_LANGUAGES, sample_size)} values")
    quota = sample_size // max(len(counts), 1)
    max_offset = f"greatest(octet_length(text) - {_EXCERPT_BYTES}, 0)"
    excerpt = f"substring(binary(text), 1 + pmod(hash(draw), 1 + {max_offset}), {_EXCERPT_BYTES})"
    return (
        labelled_df.withColumn("draw", xxhash64("text", lit(seed)))
        .filter(f"pmod(draw, {map_lookup('lang', counts)}) < {2 * quota}")
        .filter(col("text").rlike(_LETTER))
        .selectExpr("lang", "draw", f"{excerpt} AS excerpt")
        .distinct()
        .withColumn(
            "nth", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("nth") <= quota)
        .toArrow()
        .sort_by([("lang", "ascending"), ("nth", "ascending")])
    )


def train_language_model(
    labelled_df: DataFrame, *, sample_size: int = 8000, steps: int = 600, seed: int = 0
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``sample_size`` rows, using 1 KB of each.

    Sampling is based on a hash of the text, so it is independent of ids and partitioning, and
    duplicates count once. Rows with a null language or no letters are skipped; if none remain,
    an empty model is returned. Increase ``steps`` as the number of languages grows.
    """
    sample = _sample_excerpts(labelled_df, sample_size, seed)
    if not sample.num_rows:
        return LanguageModel((), None)
    languages, classes = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = unpack_binaries(sample["excerpt"].combine_chunks())
    network = train_network(data, offsets, classes, steps=steps, seed=seed)
    return LanguageModel(tuple(languages), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), using the full ``text`` as the only input.

    Text that is null or has no letters gets "und" with score 0, as does all text if the model is
    empty. Ties go to the language that sorts first. Rows are classified independently, so
    duplicates are preserved and empty input gives empty output. Existing ``lang_pred`` and
    ``score`` columns are overwritten; other columns pass through unchanged, including nulls.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = model.predict(texts)
        fields = [pa.array(languages, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it twice.
    prediction = predict.asNondeterministic()(
        when(col("text").rlike(_LETTER), col("text"))
    )
    scored = repartition_if_small(documents).select(
        struct("*").alias("document"), prediction.alias("found")
    )
    document = col("document").withField("lang_pred", col("found.lang_pred"))
    return scored.select(
        document.withField("score", col("found.score")).alias("d")
    ).select("d.*")
