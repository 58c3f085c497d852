"""Small test corpora. All text, personal data and credentials in these tests are synthetic."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from flowmart.llm.corpus import DOCUMENTS
from flowmart.llm.tokens import DEFAULT_TOKENIZER
from flowmart.sources.tables import literal_table

SYLLABLES = {
    "en": "th er on an ing ed st ou ly wh sh ea".split(),
    "de": "sch keit ung ein ver ge lich ü tz ie ber pf".split(),
    "fr": "eau é ment oi que tre eux ç elle ai ré è".split(),
}
EDGE_CASE_TEXTS = [None, "", " \n\t ", "x", "😀 naïve 中文 \x00 end", "12345 ... !!!"]


def generate_text(seed, num_words=80, lang="en"):
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ". ", ".\n"], [20, 2, 1], k=num_words)
    return "".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) + sep
        for sep in separators
    ).strip()


def replace_random_words(text, seed, num_edits):
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng.random(), 1)
    return " ".join(words)


def make_document(doc_id, text, lang="en", source="src0"):
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark, texts):
    """Build a documents DataFrame, using each text's index as its `doc_id`."""
    return literal_table(
        spark,
        [make_document(*id_and_text) for id_and_text in enumerate(texts)],
        DOCUMENTS,
    )


def write_table(data_dir, records, table_name="documents", schema=DOCUMENTS):
    """Write tuples in schema column order to a Parquet table and return the data directory."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = [dict(zip(arrow_schema.names, record)) for record in records]
    pq.write_table(
        pa.Table.from_pylist(rows, arrow_schema), data_dir / f"{table_name}.parquet"
    )
    return str(data_dir)


def read_records(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_doc_id(df):
    """Collect the rows as dictionaries, keyed by `doc_id`."""
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def load_reference_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
