"""A size-bounded Bloom filter for dropping most non-matching rows before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the filter at 32 MB. Additional keys only raise the false positive rate.
MAX_WORDS = 2**22

# A key's low bits select a 64-bit word; the six bits at each offset select a bit in that word.
_BIT_OFFSETS = (46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hash_column: Column) -> "BloomFilter":
        """Build a filter from a column of 64-bit hashes in Spark, without collecting the keys."""
        n_words = min(MAX_WORDS, 1 << df.count().bit_length())
        mask_sql = " | ".join(
            f"shiftleft(1L, int((key >>> {offset}) & 63))" for offset in _BIT_OFFSETS
        )
        word_masks = (
            df.select(hash_column.alias("key"))
            .groupBy(F.col("key").bitwiseAND(n_words - 1).alias("word"))
            .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(words)

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of hashes that may be in the filter, with no false negatives."""
        keys = hashes.view(np.int64)
        words = self.words.take(keys & (len(self.words) - 1))
        indices = np.arange(len(keys))
        for offset in _BIT_OFFSETS:
            hits = np.flatnonzero((words >> ((keys >> offset) & 63)) & 1)
            keys = keys[hits]
            words = words[hits]
            indices = indices[hits]
        return indices
