"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage's output is materialized as Parquet in the shared folder and read by the next stage, so losing
an executor recomputes at most part of one stage. All stages but the last preserve their input columns,
regardless of name, and every stage returns an empty result for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from flowmart.llm import corpus
from flowmart.llm.columns import quoted_columns
from flowmart.llm.jaccard import drop_near_duplicates
from flowmart.llm.languages import UNDETERMINED, identify_languages, learn_profiles
from flowmart.llm.mixing import mix_documents, word_count
from flowmart.llm.packing import assemble_sequences, split_documents, pack
from flowmart.llm.secret_scan import find_secrets
from flowmart.llm.spans import redact
from flowmart.session import build_session
from flowmart.sources.workspace import scratch_scope, materialize_next_state

# Unrelated hypervectors have a cosine similarity of about 0.02, so a score below this matches no known language.
MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set `lang` to the predicted language and drop documents that match none of the labelled languages.

    Null texts and texts without letters are always dropped. If no text is labelled, the rest pass through unchanged.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    identified = identify_languages(_wrap_docs(docs, "text"), profiles)
    matched = identified.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    )
    return _unwrap_docs(matched, lang=col("lang_pred"))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, including repeated rows, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plain and encoded secrets with a marker and recompute `n_chars`. Rows without secrets are unchanged."""
    redacted = find_secrets(_wrap_docs(docs, "text")).withColumn(
        "text", redact(col("text"), col("spans"))
    )
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("doc.n_chars"))
    return _unwrap_docs(redacted, text=col("text"), n_chars=n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix. A document appears once for each epoch it is used in."""
    domain_docs = corpus.with_domain(
        _wrap_docs(docs, "doc_id", "text", "lang", "source")
    )
    return _unwrap_docs(mix_documents(domain_docs, corpus.TRAINING_MIX, word_count()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents. Return one row per chunk, with its token `ids` and position in a sequence."""
    chunks = split_documents(docs, corpus.SEQUENCE_TOKENS, corpus.END_OF_DOCUMENT_ID)
    return pack(chunks.withColumn("ids_crc32", crc32("ids")), corpus.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data folder."""
    docs = corpus.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope() as scope:
            docs = scope.keep(materialize_next_state(docs, stage(spark, docs, sf_dir)))
    return docs


def main() -> None:
    """Build training sequences from a data folder and write them as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder, with one row per sequence"
    )
    args = parser.parse_args()
    assemble_sequences(run(build_session("corpus-pipeline"), args.data)).write.parquet(
        args.output
    )


def _wrap_docs(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` plus the full row as a `doc` struct, so operators cannot overwrite the original columns."""
    return docs.select(*input_cols, struct(*quoted_columns(docs)).alias("doc"))


def _unwrap_docs(docs: DataFrame, **updates: Column) -> DataFrame:
    doc = col("doc")
    for name, value in updates.items():
        doc = doc.withField(name, value)
    return docs.select(doc.alias("doc")).select("doc.*")


if __name__ == "__main__":
    main()
