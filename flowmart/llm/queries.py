"""Predefined corpus queries. Each applies one operator to a full table in a data directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    when,
)

from flowmart.llm import corpus, personal_data
from flowmart.llm.corpus import read_documents, read_embeddings
from flowmart.llm.jaccard import link_documents
from flowmart.llm.languages import identify_languages, learn_profiles
from flowmart.llm.licenses import LICENSE_NAMES, scan_licenses
from flowmart.llm.mixing import mix_documents, word_count
from flowmart.llm.neighbours import build_index, nearest_neighbours
from flowmart.llm.packing import split_documents, pack
from flowmart.llm.secret_scan import find_secrets
from flowmart.llm.tokens import count_tokens


def token_counts(
    spark: SparkSession, data_dir: str, limit: int = 512, tokenizer: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a model's context limit."""
    counts_df = count_tokens(read_documents(spark, data_dir), tokenizer)
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, learn_profiles(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mix, with one row per document and epoch it is used in. `n_tokens` is the word count."""
    mixed_docs = mix_documents(
        corpus.with_domain(read_documents(spark, data_dir)),
        corpus.TRAINING_MIX,
        word_count(),
    )
    return mixed_docs.select(
        "doc_id",
        "domain",
        "lang",
        "source",
        "epoch",
        word_count().cast("bigint").alias("n_tokens"),
    )


def similar_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Search all vectors for the top `k` by inner product, for each vector whose id is a multiple of `query_every`."""
    embeddings = read_embeddings(spark, data_dir)
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter(col("vec_id") % query_every == 0), k
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of rule-based matches, plus all spans, including learned ones."""
    spans_df = personal_data.find_personal_data(read_documents(spark, data_dir))
    return _span_report(
        spans_df, personal_data.KINDS, lambda span: span["learned"], "learned_"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links, at 80% Jaccard similarity of five-word shingles."""
    return link_documents(read_documents(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    docs = read_documents(spark, data_dir)
    pieces = split_documents(
        docs, corpus.SEQUENCE_TOKENS, corpus.END_OF_DOCUMENT_ID, tokenizer
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), corpus.SEQUENCE_TOKENS
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of plaintext matches, plus all spans, including encoded ones."""
    spans_df = find_secrets(read_documents(spark, data_dir))
    return _span_report(
        spans_df,
        ("assign", "access", "hex"),
        lambda span: size(span["layers"]) > 0,
        "encoded_",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report licences per document: where the four common ones are named, all labels, and the top notice score."""
    notices = col("notices")
    name_matches = F.filter(
        notices, lambda notice: notice["template"] < len(LICENSE_NAMES)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("bigint").alias("n_base"),
        array_min(name_matches["word"]).alias("first_word"),
        array_max(name_matches["word"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(notices).alias("labels"),
        coalesce(array_max(notices["score"]), lit(0.0)).alias("score"),
    )


def _span_report(
    spans_df: DataFrame,
    kinds: Sequence[str],
    is_extra: Callable[[Column], Column],
    prefix: str,
) -> DataFrame:
    """Return counts and a digest of the base spans, plus all spans as text. Extra spans get `prefix` on their kind."""
    base_spans = F.filter("spans", lambda span: ~is_extra(span))

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_span(span: Column) -> Column:
        kind = concat(when(is_extra(span), prefix).otherwise(""), span["kind"])
        return concat_ws(":", kind, span["start"], span["end"])

    return spans_df.select(
        "doc_id",
        *map(count_kind, kinds),
        sha2(array_join(transform(base_spans, format_span), ","), 256).alias(
            "base_sha256"
        ),
        array_join(transform("spans", format_span), ",").alias("spans"),
    )
