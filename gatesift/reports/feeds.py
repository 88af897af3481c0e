"""Data quality and overlap reports for threat feeds."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesift.functions.aggregates import sum_if
from gatesift.operators.networks import match_blocks, parse_blocks
from gatesift.operators.reputation import DEFAULT_SOURCES, ThreatSources, is_listed_by


def classify_lines(feed_lines: DataFrame) -> DataFrame:
    """Label each trimmed line with its ``kind``: blank, invalid, ipv4, ipv6, ipv4_block or ipv6_block."""
    entry = F.col("entry")
    valid_kind = F.concat(
        F.lit("ipv"), "family", F.when(entry.contains("/"), "_block").otherwise("")
    )
    kind = F.when(entry != "", F.coalesce(valid_kind, F.lit("invalid"))).otherwise(
        "blank"
    )
    return parse_blocks(feed_lines).select("feed", "entry", kind.alias("kind"))


def validate_feeds(feed_lines: DataFrame, rejects_path: str) -> DataFrame:
    """Count each feed's lines by kind and write invalid lines to ``rejects_path`` for manual review."""
    lines = classify_lines(feed_lines)
    kind = F.col("kind")
    lines.filter(kind == "invalid").drop("kind").write.mode("overwrite").parquet(
        rejects_path
    )
    return lines.groupBy("feed", "kind").agg(
        F.count("*").alias("line_count"),
        F.count_distinct(F.when(kind != "blank", F.col("entry"))).alias(
            "distinct_entries"
        ),
    )


def block_hits(addresses: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the distinct IPs that match a CIDR block, with the match count and longest prefix length."""
    matches_by_ip = match_blocks(addresses.select("clientIP"), blocks).groupBy(
        "clientIP"
    )
    return matches_by_ip.agg(
        F.count("*").alias("blocks"), F.max("prefix_length").alias("longest_prefix")
    )


def feed_agreement(
    reputation: DataFrame, sources: ThreatSources = DEFAULT_SOURCES
) -> DataFrame:
    """Measure pairwise source overlap: observed IPs listed by each source and by both, and the Jaccard similarity.

    This shows what each source adds to the consensus. IPs are pre-aggregated by source combination, which has
    low cardinality.
    """
    source_pairs = F.lit([list(pair) for pair in combinations(sources.names, 2)])
    source_a = F.col("pair")[0]
    source_b = F.col("pair")[1]
    # A zero-count placeholder row keeps every pair in the report when the input is empty.
    placeholder = reputation.sparkSession.range(1).select(F.col("id").alias("count"))
    union_size = F.col("listed_a") + F.col("listed_b") - F.col("listed_both")
    return (
        reputation.groupBy("matched_feeds")
        .count()
        .unionByName(placeholder, allowMissingColumns=True)
        .withColumn("pair", F.explode(source_pairs))
        .groupBy(source_a.alias("source_a"), source_b.alias("source_b"))
        .agg(
            sum_if(is_listed_by(source_a), "count").alias("listed_a"),
            sum_if(is_listed_by(source_b), "count").alias("listed_b"),
            sum_if(is_listed_by(source_a) & is_listed_by(source_b), "count").alias(
                "listed_both"
            ),
        )
        .withColumn("jaccard", F.try_divide("listed_both", union_size))
    )
