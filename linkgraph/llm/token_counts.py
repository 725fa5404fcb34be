"""Token counts of documents without token ids.

The pieces of a pre-token do not depend on its surroundings, so they are
counted once per distinct pre-token of the corpus, joined with the pre-token
frequencies of the documents and summed.  The counts of the most frequent
pre-tokens, a bounded list, are joined by broadcast.  A pre-token here is a run of
characters without ASCII white space; the tokenizer never joins text across
white space, so finer splits inside a run are left to it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkgraph.llm.postings import distinct_words, sums_by_document, word_postings
from linkgraph.llm.tables import most_frequent, written


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def pieces_per_word(words: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``pieces``, the number of tokens of every ``word``, as the tokenizers library gives them without added tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _tokenizer(tokenizer)
        for batch in batches:
            found = coder.encode_batch_fast(batch.column("word").to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([len(x) for x in found], pa.int32())], ["word", "count", "pieces"])

    return words.select("word", "count").mapInArrow(run, "word string, count long, pieces int")


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, broadcast: int = 1 << 17) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer`` is a file of the tokenizers library whose pre-tokenizer drops
    white space.  ``broadcast`` bounds the pre-tokens whose counts every task holds.
    Null and empty texts have 0 bytes and 0 tokens.  Rows that
    share a ``doc_id`` count as parts of one document.
    """
    words = written(pieces_per_word(distinct_words(docs), tokenizer))
    known = {row["word"]: row["pieces"] for row in most_frequent(words, "count", broadcast).collect()}
    summed = docs.sparkSession.createDataFrame([("", 1)], "word string, pieces int")
    values = words.select("word", "pieces").unionByName(summed)
    tokens = sums_by_document(word_postings(docs, known=known), values, n_tokens=F.col("times") * F.col("pieces"))
    sizes = docs.groupBy("doc_id").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")).alias("n_bytes"))
    counts = sizes.alias("s").join(tokens.alias("t"), F.expr("s.doc_id <=> t.doc_id"), "left")
    n_tokens = F.coalesce("n_tokens", F.lit(0).cast("long"))
    return counts.select("s.doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))
