"""Resolve member identities linked by shared ID cards and social security numbers (SSNs)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch.functions.text import trim_whitespace
from schemewatch.operators.components import connected_components
from schemewatch.operators.skew import bucket_by_hash, skew_join
from schemewatch.storage.scratch import checkpoint


def _normalize_identifier(col_name: str) -> Column:
    """Trim and uppercase an identifier. Return null for placeholders without digits, such as 'PENDING'."""
    return F.when(F.col(col_name).rlike("[0-9]"), F.upper(trim_whitespace(col_name)))


def build_identity_clusters(contributions: DataFrame) -> DataFrame:
    """Return each card with its cluster's smallest card number, card count and SSN count.

    Each SSN is first mapped to its smallest card number (the anchor). Only cards that share an SSN with another card
    are passed to connected components, which excludes nearly all members from the graph.
    """
    raw_ids = contributions.select("card_no", "social_security_no").distinct()
    cleaned = raw_ids.select(
        _normalize_identifier("card_no").alias("card_no"),
        _normalize_identifier("social_security_no").alias("number"),
    )
    pairs = checkpoint(cleaned).where("card_no IS NOT NULL")
    links = pairs.where("number IS NOT NULL")
    anchors = checkpoint(
        links.groupBy("number").agg(
            F.min("card_no").alias("anchor"), F.max("card_no").alias("last")
        )
    )
    edges = skew_join(
        links, anchors.where("anchor < last"), ["number"], bucket_by_hash("card_no")
    )
    components = connected_components(edges.select("card_no", "anchor")).toDF(
        "card_no", "component"
    )

    anchor_flags = pairs.selectExpr("card_no", "0 AS anchored").union(
        anchors.selectExpr("anchor", "1")
    )
    cards = anchor_flags.groupBy("card_no").agg(F.sum("anchored").alias("anchored"))
    clusters = (
        cards.join(components, "card_no")
        .groupBy("component")
        .agg(
            F.min("card_no").alias("cluster_card"),
            F.count("*").alias("cards"),
            F.sum("anchored").alias("social_numbers"),
        )
    )
    clustered = skew_join(
        components, clusters, ["component"], bucket_by_hash("card_no")
    )
    return cards.join(clustered, "card_no", "left").selectExpr(
        "card_no",
        "coalesce(cluster_card, card_no) AS cluster_card",
        "coalesce(cards, 1) AS cards",
        "coalesce(social_numbers, anchored) AS social_numbers",
    )
