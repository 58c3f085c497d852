"""Corpus table readers, and settings for the built-in queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from flowmart.llm.mixing import Level, Recipe
from flowmart.sources.files import escape_glob

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
EMBEDDINGS = "vec_id bigint, embedding array<float>"

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

# Sources in each domain. Unlisted sources default to the "web" domain.
DOMAINS = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "forums": ("src8", "src9", "src10"),
}
TRAINING_MIX = Recipe(
    levels=(
        Level("domain", {"web": 0.45, "books": 0.25, "news": 0.2, "forums": 0.1}),
        Level("lang", {"en": 0.46, "de": 0.18, "es": 0.18, "fr": 0.18}, default=0.02),
        Level("source", {"src0": 3}),
    ),
    corpus_share=0.8,
    max_epochs=2,
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, which has at least the columns in the `DOCUMENTS` schema."""
    return spark.read.parquet(escape_glob(f"{data_dir}/documents.parquet"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `embeddings` table, which has at least the columns in the `EMBEDDINGS` schema, at any precision."""
    return spark.read.parquet(escape_glob(f"{data_dir}/embeddings.parquet"))


def with_domain(docs: DataFrame) -> DataFrame:
    """Add a `domain` column derived from `source`, overwriting any existing column of that name."""
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAINS.items()
    )
    return docs.withColumn("domain", coalesce(*domain_cases, lit("web")))
