"""Entity resolution for likely duplicates that exact key matching misses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import normalize_text
from tillhouse.operators.components import (
    build_edges_by_shared_columns,
    with_connected_components,
)
from tillhouse.operators.lookup import join_dimension
from tillhouse.operators.ordering import with_row_number
from tillhouse.plans.entities import CUSTOMER, SUPPLIER
from tillhouse.storage.scratch import checkpoint


def cluster_customers_by_email(staged: DataFrame) -> DataFrame:
    """Cluster customer keys that are linked directly or transitively by a shared email address.

    All of a customer's rows are used. Case and padding are ignored, as are values without an ``@``.
    """
    customer_emails = checkpoint(CUSTOMER.mentions(staged, "customer_email").distinct())
    addresses = customer_emails.where(F.col("customer_email").contains("@"))
    addresses = addresses.withColumn("address", normalize_text("customer_email"))
    edges = build_edges_by_shared_columns(addresses, "customer_id", ["address"])
    return with_connected_components(
        customer_emails.select("customer_id").distinct(), "customer_id", edges
    ).select(
        "customer_id",
        F.col("component").alias("cluster_id"),
        F.col("component_size").alias("cluster_size"),
    )


def group_similar_suppliers(staged: DataFrame) -> DataFrame:
    """Transitively group suppliers in the same city whose names are within edit distance 1.

    Matching ignores case and padding. Each group is labeled with its lexicographically first name.
    """
    suppliers = SUPPLIER.mentions(staged).distinct().toDF("name", "city")
    suppliers = checkpoint(with_row_number(suppliers, "number", ["name", "city"]))
    edges = build_edges_by_shared_columns(
        _build_blocking_keys(suppliers), "number", ["city", "before", "after"]
    )
    components = checkpoint(with_connected_components(suppliers, "number", edges))
    canonical_names = components.where("number = component AND component_size > 1")
    canonical_names = canonical_names.select("component", F.col("name").alias("leader"))
    return join_dimension(components, canonical_names, ["component"]).select(
        "name",
        "city",
        F.coalesce("leader", "name").alias("group_name"),
        F.col("component_size").alias("group_size"),
    )


def _build_blocking_keys(suppliers: DataFrame) -> DataFrame:
    """Build blocking keys that two suppliers share when their names are within edit distance 1.

    A key is the city plus hashes of the name's prefix (``before``) and suffix (``after``) around a
    wildcard, which either replaces a character or sits between two. Two replacing wildcards match
    on a substitution, and one of each kind on an insertion, so no pairwise name comparison is
    needed, even in the largest city.

    Each hash is the XOR of 64-bit hashes of the characters and their offsets from the name's start
    (prefix) or end (suffix). Cumulative XORs therefore give all keys in one pass at any length.
    """
    chars_with_sentinel = F.regexp_extract_all(
        normalize_text("name"), F.lit(r"(?s).|\z"), 0
    )
    names = suppliers.repartition("number").withColumn("spelling", chars_with_sentinel)
    exploded_chars = names.withColumn("length", F.size("spelling")).select(
        "number", "city", "length", F.posexplode("spelling").alias("place", "character")
    )
    hash_from_start = F.xxhash64("place", "character")
    hash_from_end = F.xxhash64(F.col("length") - F.col("place"), "character")
    name_window = Window.partitionBy("number").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_hash = F.bit_xor(hash_from_start).over(name_window.orderBy("place"))
    suffix_hash = F.bit_xor(hash_from_end).over(name_window.orderBy(F.desc("place")))
    blocking_keys = exploded_chars.select(
        "number",
        "city",
        prefix_hash.bitwiseXOR(hash_from_start).alias("before"),
        F.array(suffix_hash, suffix_hash.bitwiseXOR(hash_from_end)).alias("after"),
    )
    return blocking_keys.withColumn("after", F.explode("after"))
