"""Queries that run each operator on a full corpus table, returning checksums in place of large outputs.

The corpus directory holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import bpe, lexical_search, packing, pii
from tillcast.llm.embedding_dedup import CollisionFilter, near_duplicates
from tillcast.llm.extraction import with_main_text
from tillcast.llm.jaccard import JaccardJoin, JaccardSimilarity
from tillcast.llm.language_model import fit_language_model, score_texts
from tillcast.llm.neighbours import OneBitIndex
from tillcast.llm.phrases import PhraseCounts, PhraseRules
from tillcast.llm.quality import AttentionModel, fit_quality_model, with_quality_score
from tillcast.llm.sharding import assign_shards
from tillcast.llm.texts import limit_text_batches
from tillcast.llm.toxicity import fit_toxicity_model, with_toxicity

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
ROUND_TRIP_TOKENIZER = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. Also calls ``limit_text_batches``, since every query starts here."""
    limit_text_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_fold(num_folds: int) -> Column:
    """Assign each document a fold from the CRC-32 of its id cast to string. A null id gives a null fold."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks that fit in one sequence, each with an ``ids_crc32`` checksum."""
    chunks = packing.tokenize_into_pieces(
        docs,
        tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )
    return chunks.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids"
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> AttentionModel:
    """Train the quality classifier on four of five folds, holding out fold 0 for evaluation."""
    return fit_quality_model(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(document_fold(5) != 0),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = tokenize_into_chunks(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return packing.pack_pieces(chunks.drop("ids"), SEQUENCE_TOKENS)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors linked by cosine similarity >= 0.93 and mark which to keep in each cluster."""
    return near_duplicates(
        read_table(spark, data_dir, "embeddings"), CollisionFilter(threshold=0.93)
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return OneBitIndex(embeddings).search(
        embeddings.filter(F.col("vec_id") % 50 == 0), 5
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 40 shards whose row counts differ by at most one, co-locating identical texts.

    ``size`` is the text's UTF-8 byte length plus 16. Null text is treated as empty: ``size`` is 16, ``text_crc32`` is 0.
    """
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.xxhash64(content).alias("content"),
    )
    sharded = assign_shards(records, NUM_SHARDS, key="content").drop("content")
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by Jaccard similarity >= 0.85 on four-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"),
        JaccardSimilarity(words=4, threshold=0.85),
    ).components()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = with_quality_score(docs, train_quality_model(docs, data_dir))
    return scored.select(
        "doc_id", document_fold(5).eqNullSafe(0).alias("held_out"), "score", predicted
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = with_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a checksum of its email, IP address, card and phone spans."""
    high_confidence_kinds = [
        recognizer.kind for recognizer in pii.RECOGNIZERS if recognizer.certain
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.with_pii_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ],
        F.sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, tokenizer_path(ROUND_TRIP_TOKENIZER, tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under language models trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = document_fold(7).eqNullSafe(2)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.total).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label, supporting evidence and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(document_fold(5) != 0)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        document_fold(5).eqNullSafe(0).alias("held_out"),
        "score",
        predicted,
        "words",
        "neighbours",
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 phrases of two to five words that occur at least 100 times."""
    rules = PhraseRules(longest=5, min_count=100, absorbed_share=1.0)
    return PhraseCounts(read_table(spark, data_dir, "documents"), rules).best(2000)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25 with k1 = 2 and b = 0.5."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return lexical_search.search(
        docs, items, 50, lexical_search.Bm25(k1_tenths=20, b_percent=50)
    )
