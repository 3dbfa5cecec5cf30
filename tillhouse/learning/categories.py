"""Product category classification, using naive Bayes on words in the name and description.

The model is a table of counts, so a product's own contribution can be subtracted exactly. This
gives a leave-one-out prediction for every product at the cost of a single training run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import MISSING_CATEGORY_LABEL
from tillhouse.operators.lookup import join_dimension
from tillhouse.plans.entities import PRODUCT
from tillhouse.plans.model import SalesModel
from tillhouse.storage.scratch import checkpoint

# Additive smoothing for word counts, so that an unseen word cannot zero a category's probability.
SMOOTHING = 0.1

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Log-likelihood terms are summed as integer multiples of this, making the sum order-independent.
_EVIDENCE_UNIT = 1e-9


def predict_missing_category(model: SalesModel) -> DataFrame:
    """Return each product's recorded category (null if blank or ``N/A``) and predicted category.

    Predictions can be used to impute missing categories and to flag mislabelled products.
    """
    product_attributes = model.describe(
        PRODUCT, "product_name", "product_category", "product_description"
    )
    products = product_attributes.select(
        "product_id",
        F.nullif("product_category", F.lit(MISSING_CATEGORY_LABEL)).alias("label"),
        _distinct_words("product_name").alias("in_name"),
        _distinct_words("product_description").alias("in_text"),
    )
    products = checkpoint(products).withColumn(
        "length", F.size("in_name") + F.size("in_text")
    )

    in_both_fields = F.array_intersect("in_name", "in_text")
    in_one_field = F.array_except(F.concat("in_name", "in_text"), in_both_fields)
    words_by_frequency = F.stack(
        F.lit(2), F.lit(1), in_one_field, F.lit(2), in_both_fields
    ).alias("uses", "words")
    term_frequencies = products.select("product_id", "label", words_by_frequency)
    term_frequencies = term_frequencies.withColumn("word", F.explode("words")).drop(
        "words"
    )
    vocab_size = term_frequencies.select("word").distinct().count()

    category_key = F.col("label").alias("category")
    word_counts = (
        term_frequencies.dropna()
        .groupBy("word", category_key)
        .agg(F.sum("uses").alias("word_uses"))
    )
    counts_by_word = word_counts.groupBy("word").agg(
        F.collect_list(F.struct("category", "word_uses")).alias("counts")
    )
    matches = join_dimension(
        term_frequencies, counts_by_word, ["word"], "inner"
    ).select("*", F.inline("counts"))
    count_excluding_self = _leave_one_out_count(
        F.col("category"), F.col("word_uses"), F.col("uses")
    )
    weight = F.floor(
        F.col("uses") * F.log1p(count_excluding_self / SMOOTHING) / _EVIDENCE_UNIT
    )
    weights = matches.groupBy("product_id", "category").agg(
        F.sum(weight).alias("weight")
    )
    weights_by_product = weights.groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("category", "weight"))).alias(
            "evidence"
        )
    )

    def compute_neg_log_posterior(stats: Column) -> Column:
        category = stats["category"]
        product_count = _leave_one_out_count(category, stats["members"], F.lit(1))
        total_words = _leave_one_out_count(category, stats["all_uses"], F.col("length"))
        log_normalizer = F.col("length") * F.log(
            total_words / SMOOTHING + vocab_size + 1
        )
        word_score = (
            F.coalesce(F.try_element_at("evidence", category), F.lit(0))
            * _EVIDENCE_UNIT
        )
        scored_category = F.struct(
            log_normalizer - F.log(product_count) - word_score,
            category.alias("category"),
        )
        return F.when(product_count > 0, scored_category)

    category_stats = (
        products.dropna()
        .groupBy(category_key)
        .agg(F.count("*").alias("members"), F.sum("length").alias("all_uses"))
    )
    stats_array = category_stats.agg(
        F.collect_list(F.struct(*category_stats.columns))
    ).scalar()
    scoring_input = products.join(weights_by_product, "product_id", "left").withColumn(
        "sizes", stats_array
    )
    predicted = F.array_min(F.transform("sizes", compute_neg_log_posterior))[
        "category"
    ].alias("predicted_category")
    return scoring_input.select(
        "product_id", F.col("label").alias("category_name"), predicted
    )


def _leave_one_out_count(
    category: Column, count: Column, own_contribution: Column
) -> Column:
    """Return a category's count excluding the current product's contribution."""
    return count - F.when(F.col("label") == category, own_contribution).otherwise(0)


def _distinct_words(column_name: str) -> Column:
    """Tokenize into distinct words, so that repeats in a description cannot outweigh the name."""
    text = F.lower(F.coalesce(column_name, F.lit("")))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0))
