"""A four-stage pipeline from raw documents to packed training sequences; each stage reads the previous one's output.

Each stage takes a SparkSession, the current documents and the corpus directory. All but the last return documents.
Every stage processes texts of any length without truncation, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import packing, pii, queries
from tillcast.llm.frames import pack_row, unpack_row
from tillcast.llm.jaccard import JaccardJoin, JaccardSimilarity
from tillcast.llm.quality import with_quality_score
from tillcast.session import checkpoint_as_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows accepted by the quality classifier, or all rows if none has an entry in the ``labels`` table.

    Null text is scored as an empty string. The id and other columns do not affect the score and are left unchanged.
    """
    scored_df = with_quality_score(
        docs.select(pack_row(docs), "text"), queries.train_quality_model(docs, sf_dir)
    )
    return unpack_row(scored_df.filter(F.col("score") >= queries.QUALITY_THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of documents linked by Jaccard similarity >= 0.8 on five-word shingles.

    Rows that share an id are deduplicated to one. Rows with no words or a null id are not clustered and are kept.
    """
    return JaccardJoin(docs, JaccardSimilarity(words=5, threshold=0.8)).deduplicated()


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for the redacted rows.

    All rows are kept, including duplicates. Null texts, texts without PII and all other columns are unchanged.
    """
    masked, row = F.col("masked"), F.col("row")
    redacted_row = row.withField("text", masked)
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length(masked).cast(docs.schema["n_chars"].dataType)
        )
    redacted_df = pii.with_redacted_text(docs.select(pack_row(docs), "text"), "masked")
    return unpack_row(
        redacted_df.select(
            F.when(masked.isNull(), row).otherwise(redacted_row).alias("row")
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence of at most 1,024 tokens.

    Each input row is treated as a document; null or empty text yields only the end token. Only id and text are read.
    """
    packed_df = packing.pack_pieces(
        queries.tokenize_into_chunks(docs), queries.SEQUENCE_TOKENS
    )
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_as_table(stage(spark, docs, sf_dir))
    return docs
