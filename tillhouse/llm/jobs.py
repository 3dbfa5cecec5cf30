"""Jobs that run the corpus operators with production settings on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.jaccard_join import near_duplicate_groups
from tillhouse.llm.language import fit_language_model
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.main_text import extract_main_text
from tillhouse.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from tillhouse.llm.neighbours import find_nearest_neighbours
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.toxicity import fit_toxicity
from tillhouse.storage.scratch import scratch_table

TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 1
SEQUENCE_LENGTH = 4096
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    return standard_packing(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of them from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    train_labels = read_table(spark, data_dir, "labels").where(~held_out)
    toxic = F.col("toxic").cast("int")
    prior = train_labels.agg(F.avg(toxic)).first()[0]
    model = fit_toxicity(docs.where(~held_out), train_labels.where(toxic == 1), prior)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a fifth of them from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    predictions = fit_language_model(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of each vector with an id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), count=20)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with near-duplicates of earlier lines removed."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("n_chars", char_count())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = scratch_table(
        docs.select("doc_id", "source", word_count().alias("size"))
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    mixed = standard_mix(doc_sizes, F.col("size"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", char_count().alias("n_chars"), "template_lines"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), 3, 0.9)


def standard_mix(docs: DataFrame, size: Column) -> DataFrame:
    """Sample 1.5 epochs of the corpus, weighted by source and capped at 2 epochs per source."""
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        size,
        epochs=1.5,
        max_epochs=2,
    )


def standard_packing(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences and return the chunks with an ``ids_crc32`` checksum.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = pack_documents(
        docs, tokenizer_path, EOD_TOKEN_ID, SEQUENCE_LENGTH, by_word=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = ("sequence_id", "offset")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, *position_cols, "ids"
    )


def char_count() -> Column:
    """Return the number of Unicode code points in ``text``, or 0 if it is null."""
    return F.coalesce(F.length("text"), F.lit(0)).cast("long")


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
