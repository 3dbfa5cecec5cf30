"""Tests for supplier and customer entity resolution. The misspellings are synthetic."""

from tests.support.comparing import collect_sorted_tuples
from tests.support.rows import make_sale
from tillhouse.quality import jobs


def test_suppliers_in_same_city_are_grouped_transitively_within_edit_distance_one(
    spark, tables_of
):
    padding = "ab" * 50_000
    groups = [
        [
            ("ACME ", "Eastby"),
            ("acme", "Eastby"),
            ("acne", "Eastby"),
            ("a🐟cne", "Eastby"),
        ],
        [("came", "Eastby")],
        [("acme", "Westby")],
        [(" ", ""), ("x", "")],
        [(f"{padding}x{padding}", ""), (f"{padding}{padding}", "")],
        [(f"{padding}yz{padding}", "")],
    ]
    rows = [
        make_sale(supplier_name=name, supplier_city=city)
        for group in groups
        for name, city in group
    ]
    expected = [
        (*member, min(group)[0], len(group)) for group in groups for member in group
    ]
    assert collect_sorted_tuples(
        jobs.supplier_duplicate_groups(spark, tables_of(rows))
    ) == sorted(expected)


def test_customers_are_clustered_by_any_shared_email(spark, tables_of):
    emails = [
        (3, "one@mail.example"),
        (2, " ONE@mail.example "),
        (2, "two@mail.example"),
        (-1, "two@mail.example"),
        (4, "none"),
        (5, "none"),
        (5, "lost@mail.example"),
        (0, "lost@mail.example"),
    ]
    rows = [
        make_sale(sale_customer_id=customer_id, customer_email=email)
        for customer_id, email in emails
    ]
    clusters_df = jobs.customer_identity_clusters(spark, tables_of(rows))
    assert collect_sorted_tuples(clusters_df) == [
        (-1, -1, 3),
        (2, -1, 3),
        (3, -1, 3),
        (4, 4, 1),
        (5, 5, 1),
    ]
