"""Compact document fingerprints using one-permutation MinHash, in pure Spark SQL expressions.

Each shingle is hashed once (Li, Owen and Zhang, 2012). The top bits of the hash select a bin, and
each bin keeps its minimum hash. An empty bin is filled from the first non-empty bin in its own
random probe sequence (Shrivastava, "Optimal Densification", 2017). Only a few low-order bits per
bin are stored, and the similarity estimate corrects for collisions (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dimwright.functions.sql import Sql, literal
from dimwright.llm.frames import let, repartition_if_small

_QUICK_PROBES = 12
_WHITE_SPACE = literal(r"\s+")


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of ``bins * bits / 4`` hexadecimal digits."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins < 32
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
        ):
            raise ValueError(
                "bins must be a power of two from 32, and bits one from 1 to 16"
            )

    def _bin(self, value: Sql) -> Sql:
        """Map a signed hash to its bin index, so that sorted hashes are also sorted by bin."""
        return f"int(shiftright({value}, {65 - self.bins.bit_length()}) + {self.bins // 2})"

    def _minima(self, text: Sql) -> dict[str, Sql]:
        """Build ``let`` bindings for the ``filled`` bin indices and the per-bin ``minima``."""
        shingle = ", ".join(
            f"get(words, i + {offset})" for offset in range(self.shingle_words)
        )
        starts = f"sequence(0, greatest(size(words) - {self.shingle_words}, 0))"
        tokens = f"array_remove(split(lower(coalesce({text}, '')), {_WHITE_SPACE}), '')"
        is_first_in_bin = f"i = 0 OR {self._bin('h')} <> {self._bin('hashes[i - 1]')}"
        padding = (
            "array_repeat(bigint(NULL), filled[i] - IF(i = 0, 0, filled[i - 1] + 1))"
        )
        return {
            "words": f"transform({tokens}, word -> xxhash64(word))",
            "hashes": f"sort_array(transform({starts}, i -> xxhash64({shingle})))",
            "lowest": f"filter(hashes, (h, i) -> {is_first_in_bin})",
            "filled": f"transform(lowest, h -> {self._bin('h')})",
            "minima": f"flatten(transform(lowest, (h, i) -> concat({padding}, array(h))))",
        }

    def _densified(self) -> Sql:
        """Build the densified signature, which has a value in every bin.

        An empty bin first tries a few direct probes. If they all miss, the signature is sparse,
        and it is cheaper to rank the non-empty bins by the rest of the probe sequence. A copied
        value is rehashed with its new bin index to keep collisions independent.
        """
        probes = (
            f"get(minima, hash(b, {-n}) & {self.bins - 1})"
            for n in range(1, _QUICK_PROBES)
        )
        ranked_bins = (
            f"transform(filled, other -> xxhash64(b, other) & {-self.bins} | other)"
        )
        fallback = f"minima[int(array_min({ranked_bins}) & {self.bins - 1})]"
        rehashed = f"xxhash64(coalesce({', '.join(probes)}, {fallback}), b)"
        return f"transform(sequence(0, {self.bins - 1}), b -> coalesce(get(minima, b), {rehashed}))"

    def fingerprint(self, text: Sql) -> Sql:
        """Compute the fingerprint of the full text, ignoring case and whitespace differences.

        A text that is null, empty or shorter than one shingle is treated as a single shingle.
        """
        bins_per_word = 32 // self.bits
        packed = " | ".join(
            f"shiftleft(dense[i + {offset}] & {2**self.bits - 1}, {offset * self.bits})"
            for offset in range(bins_per_word)
        )
        starts = f"sequence(0, {self.bins - 1}, {bins_per_word})"
        return let(
            {**self._minima(text), "dense": self._densified()},
            f"lower(array_join(transform({starts}, i -> lpad(hex({packed}), 8, '0')), ''))",
        )

    def likeness(self, left: Sql, right: Sql) -> Sql:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints; null if either is null."""
        parse_word = "bigint(conv(substr(pair[{}], i, 8), 16, 10))".format
        starts = f"sequence(1, {self.bins * self.bits // 4}, 8)"
        any_bit_set = " | ".join(
            f"shiftright(d, {shift})" for shift in range(self.bits)
        )
        low_bit_mask = (2**32 - 1) // (2**self.bits - 1)
        count_mismatches = f"(n, d) -> n + bit_count(({any_bit_set}) & {low_bit_mask})"
        random_mismatches = literal(self.bins * (1 - 0.5**self.bits))
        return let(
            {
                "pair": f"array({left}, {right})",
                "differences": f"transform({starts}, i -> {parse_word(0)} ^ {parse_word(1)})",
                "estimate": f"1 - aggregate(differences, 0, {count_mismatches}) / {random_mismatches}",
            },
            "IF(estimate < 0, 0D, estimate)",
        )


def fingerprint_documents(
    documents: DataFrame,
    fingerprinter: Fingerprinter = Fingerprinter(),
    *,
    text: Sql = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of each row's ``text`` as column ``name``, overwriting it if it exists.

    Identical texts get identical fingerprints, and null text is treated as empty. Each row is
    processed independently and without truncation, so duplicate rows are preserved, other columns
    pass through unchanged (including nulls), and empty input gives empty output.
    """
    return repartition_if_small(documents).withColumn(
        name, expr(fingerprinter.fingerprint(text))
    )
