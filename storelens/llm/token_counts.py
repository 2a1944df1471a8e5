"""Token counts of whole texts, huge ones in overlapping chunks.

A tokenizer's time and memory on one call grow with the text, so a huge text
is encoded in chunks that overlap. Where a word ends at the same place in two
neighbouring chunks, both go on alike from there, and the counts are spliced
at that place. If an overlap holds no such place it is widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.word_tokens import WordEncoder, load_tokenizer
from storelens.sources.tables import read_table

#: Longer texts are encoded in chunks of so many characters, which overlap by OVERLAP.
CHUNK = 32_768
OVERLAP = 256
#: What follows a place within so many characters can decide whether a word ends there.
LOOKAHEAD = 32


def _word_ends(tokenizer, text: str, base: int) -> tuple[dict[int, int], int]:
    """Tokens up to each place where a word ends, by place in the whole text; all tokens."""
    coded = tokenizer.encode(text, add_special_tokens=False)
    words, spans = coded.word_ids, coded.offsets
    ends = {base + spans[i][1]: i + 1 for i in range(len(words))
            if (i + 1 == len(words) or words[i] != words[i + 1]) and not text[spans[i][1] - 1].isspace()}
    return ends, len(words)


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of ``text``, from overlapping chunks."""
    ends, n = _word_ends(tokenizer, text[:chunk + overlap], 0)
    total, begin, since = 0, 0, 0  # since: tokens of the current chunk that are counted already
    for at in range(chunk, len(text), chunk):
        after, m = _word_ends(tokenizer, text[at:at + chunk + overlap], at)
        wide = overlap
        while True:
            stop = at + wide
            shared = [p for p in ends if p in after and at < p <= stop - LOOKAHEAD and ends[p] >= since]
            if shared or stop >= len(text):
                break
            wide *= 2
            ends, n = _word_ends(tokenizer, text[begin:at + wide], begin)
            after, m = _word_ends(tokenizer, text[at:at + chunk + max(overlap, wide)], at)
        if not shared:  # the current chunk already reaches the end of the text
            return total + n - since
        place = min(shared)
        total += ends[place] - since
        ends, n, begin, since = after, m, at, after[place]
    return total + n - since


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs(doc_id, text, ...)``.

    A null text counts as empty: no bytes and no tokens.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = load_tokenizer(tokenizer)
        encoder = WordEncoder(own, keeps_spaces=True)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                texts = part["text"]
                huge = pc.greater(pc.utf8_length(texts), CHUNK)
                _, bounds = encoder.encode(pc.if_else(huge, "", texts))
                counts = np.diff(bounds).astype(np.int64)
                for i in np.flatnonzero(huge.to_numpy(zero_copy_only=False)):
                    counts[i] = count_in_chunks(own, texts[int(i)].as_py())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pc.binary_length(texts).cast(pa.int64()), pa.array(counts), pa.array(counts > limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents under the byte-level vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, root, "documents"), path)
