"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. Every stage except the last preserves the documents schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.jobs import char_count, read_table, standard_mix, standard_packing
from tillhouse.llm.language import fit_language_model, filter_by_language
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.mixing import explode_copies, word_count
from tillhouse.storage.scratch import scratch_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not mostly in one of the corpus's languages."""
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines and drop documents that become blank as a result."""
    deduped_df = remove_repeated_lines(
        docs.select(F.struct("*").alias("doc"), "doc_id", "text")
    )
    filtered_df = deduped_df.where(
        (F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")
    )
    doc = (
        F.col("doc").withField("text", F.col("text")).withField("n_chars", char_count())
    )
    return filtered_df.select(doc.alias("doc")).select("doc.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies keep their doc_id."""
    nested_df = docs.select(F.struct("*").alias("doc"), "doc_id", "source")
    return explode_copies(standard_mix(nested_df, word_count("doc.text"))).select(
        "doc.*"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence."""
    return standard_packing(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
