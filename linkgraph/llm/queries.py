"""Corpus jobs over a folder of tables, with the settings used in production.

Each function takes a session and the folder that holds ``documents``,
``labels`` and ``embeddings`` as Parquet, works on the whole table and returns
its full result.  ``tokenizers`` is the folder with the vocabulary files; it
defaults to the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm import (
    bpe,
    conversation_trie,
    language,
    lattice_lm,
    line_rules,
    main_text,
    packing,
    quality,
    similar_sets,
    similar_vectors,
    source_divergence,
    token_counts,
    toxicity,
)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _vocabulary(name: str, folder: str | None) -> str:
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def fold() -> Column:
    """A document's fold from 0 to 4, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def packed_sequences(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as pieces packed into training sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, base, "documents"), _vocabulary("byte_bpe_50k.json", tokenizers), 2048, 0)
    return packing.pack(pieces, 2048)


def bpe_round_trip(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Digest of every document's byte-level BPE ids and of the text decoded from them."""
    return bpe.round_trip_digests(_table(spark, base, "documents"), _vocabulary("byte_bpe_50k.json", tokenizers))


def document_token_counts(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 2048 tokens."""
    return token_counts.count_tokens(_table(spark, base, "documents"), _vocabulary("word_bpe_49k.json", tokenizers), 2048)


def language_model_scores(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Probability of every document under a subword model learned from four folds; the fifth is held out."""
    docs = _table(spark, base, "documents")
    scores = lattice_lm.score_texts(docs, fold() != 1, _vocabulary("piece_bpe_32k.model", tokenizers))
    return scores.withColumn("held_out", fold() == 1)


def line_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rule counts and verdict for every document, with lines in over 5 % of a source's different texts, and in over 3, as boilerplate."""
    return line_rules.apply_line_rules(_table(spark, base, "documents"), limit=3, most_removed=0.5, share=0.05)


def _known_labels(spark: SparkSession, base: str) -> DataFrame:
    """Labels of the documents outside the held-out fold."""
    return _table(spark, base, "labels").filter(fold() != 0)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Learned quality of every document; below 0.3 it is predicted to be poor."""
    docs = _table(spark, base, "documents")
    scores = quality.score_quality(docs, quality.fit_quality_model(docs, _known_labels(spark, base)))
    return scores.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Learned toxicity of every document; from 0.5 on it is predicted to be toxic."""
    docs = _table(spark, base, "documents")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, _known_labels(spark, base)))
    verdict = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", (fold() == 0).alias("held_out"), "score", verdict, "n_windows", "worst_window")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out fold."""
    docs = _table(spark, base, "documents")
    model = language.fit_language_model(docs.select("doc_id", "text", "lang").filter(fold() != 0))
    return language.predict_language(docs, model).select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the group of texts that share three quarters of their 5-word shingles."""
    return similar_sets.similar_documents(_table(spark, base, "documents"), percent=75)


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding with its links and group among vectors of its label with a cosine of 0.93 or more."""
    return similar_vectors.similar_vectors(_table(spark, base, "embeddings"), cosine=0.93)


def conversation_prefixes(spark: SparkSession, base: str) -> DataFrame:
    """Shared openings of all conversations, each rebuilt on the head of the first conversation of its group of five ids."""
    conv = F.col("conv_id")
    head = F.crc32(conv.cast("string").cast("binary")) % 9
    return conversation_trie.conversation_trie(_table(spark, base, "conversations"), conv - conv % 5, head)


def divergence_of_sources(spark: SparkSession, base: str) -> DataFrame:
    """How far the words of each source depart from other sources of its language, with its 200 most typical terms."""
    return source_divergence.source_divergence(_table(spark, base, "documents"))


def page_main_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article of every web page, without menus, notices, adverts and other furniture."""
    return main_text.extract_main_text(_table(spark, base, "pages"))
