"""Mine wildcard templates from the paths that scanners probe, as candidates for firewall rules.

A path is tokenised into words and delimiters; the delimiters alone define its shape. A word stays literal if enough
distinct probed paths of that shape have it at the same position, and any other word becomes ``*``. For example,
``/backup/shop12.sql`` and ``/backup/crm7.sql`` both generalise to ``/backup/*.sql``. Based on Vaarandi,
"A Data Clustering Algorithm for Mining Patterns From Event Logs" (2003).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesift.functions.requests import is_error_response, is_success_response
from gatesift.operators.joins import lookup_join
from gatesift.workspace import materialize

WILDCARD = "*"

# An asterisk in a path counts as part of a word, so an asterisk in a template is always a wildcard.
_WORD_PATTERN = r"[\p{L}\p{N}*]+"


def _extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _build_template(path: Column, literal_positions: Column) -> Column:
    def generalise(word: Column, position: Column) -> Column:
        return F.when(
            F.array_contains(literal_positions, position) & ~word.contains(WILDCARD),
            word,
        ).otherwise(WILDCARD)

    words = F.transform(_extract_words(path), generalise)
    return F.array_join(
        F.zip_with(
            F.split(path, _WORD_PATTERN),
            words,
            lambda delimiter, word: F.concat_ws("", delimiter, word),
        ),
        "",
    )


def _template_to_regex(template: Column) -> Column:
    escaped = F.regexp_replace(template, r"[\\.^$|?+()\[\]{}]", r"\\$0")
    return F.concat(
        F.lit("^"),
        F.replace(escaped, F.lit(WILDCARD), F.lit(_WORD_PATTERN)),
        F.lit("$"),
    )


def _aggregate_by_path(requests: DataFrame) -> DataFrame:
    """Return each ``path`` with its ``shape`` hash and its error (``refused``) and success (``served``) counts."""
    return (
        requests.filter(F.col("clientRequestPath").isNotNull())
        .groupBy(F.col("clientRequestPath").alias("path"))
        .agg(
            F.count_if(is_error_response()).alias("refused"),
            F.count_if(is_success_response()).alias("served"),
        )
        .withColumn(
            "shape", F.xxhash64(F.regexp_replace("path", _WORD_PATTERN, WILDCARD))
        )
    )


def _with_templates(probes: DataFrame, min_support: int) -> DataFrame:
    word_keys = F.transform(
        _extract_words("path"),
        lambda word, position: F.xxhash64(F.col("shape"), position, word),
    )
    words = probes.select(
        "path",
        "shape",
        "refused",
        F.posexplode_outer(word_keys).alias("place", "word_key"),
    )
    frequent_words = materialize(
        words.groupBy("word_key").count().filter(F.col("count") >= min_support), "words"
    )
    literal_positions = F.collect_list(
        F.when(F.col("count").isNotNull(), F.col("place"))
    )
    grouped = lookup_join(words, frequent_words, "word_key").groupBy(
        "path", "shape", "refused"
    )
    return grouped.agg(
        _build_template(F.col("path"), literal_positions).alias("template")
    )


def _count_false_positives(paths: DataFrame, templates: DataFrame) -> DataFrame:
    """Count the successful requests each template matches. Paths are compared only with templates of the same shape."""
    candidates = lookup_join(
        paths.filter(F.col("served") > 0),
        templates.select("shape", "template"),
        "shape",
        "inner",
    )
    word_matches = F.zip_with(
        _extract_words("template"),
        _extract_words("path"),
        lambda expected, word: expected.isin(WILDCARD, word),
    )
    matched = candidates.filter(~F.array_contains(word_matches, False))
    return matched.groupBy("template").agg(F.sum("served").alias("served_requests"))


def mine_templates(
    requests: DataFrame, min_paths: int = 5, min_fraction: float = 0.002
) -> DataFrame:
    """Return the templates covering at least ``min_paths`` probes and ``min_fraction`` of all, highest support first.

    A probe is a path with more error than success responses. ``regex`` is the template as a regular expression.
    ``paths`` and ``probe_requests`` count the paths and failed requests it was mined from, and ``served_requests``
    counts the successful requests it would also block. Probes without a qualifying template are aggregated into a
    final row with a null template.
    """
    paths = materialize(_aggregate_by_path(requests), "paths")
    probes = paths.filter(F.col("refused") > F.col("served"))
    min_support = max(min_paths, math.ceil(probes.count() * min_fraction))
    is_frequent = F.col("paths") >= min_support
    templates = (
        _with_templates(probes, min_support)
        .groupBy("template", "shape")
        .agg(
            F.count("*").alias("paths"),
            F.sum("refused").alias("refused"),
            F.min("path").alias("path"),
        )
        .groupBy(
            *(
                F.when(is_frequent, F.col(name)).alias(name)
                for name in ("template", "shape")
            )
        )
        .agg(
            F.sum("paths").alias("paths"),
            F.sum("refused").alias("probe_requests"),
            F.min("path").alias("example"),
        )
    )
    templates = materialize(templates, "templates")
    template = F.col("template")
    return (
        templates.join(_count_false_positives(paths, templates), "template", "left")
        .fillna({"served_requests": 0})
        .select(
            template,
            _template_to_regex(template).alias("regex"),
            "paths",
            "probe_requests",
            "served_requests",
            "example",
        )
        .orderBy(template.isNull(), F.desc("paths"), template)
    )
