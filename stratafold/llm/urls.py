"""URL filtering with class association rules (Liu, Hsu and Ma, 1998).

A curated allow/block list of hosts and paths classifies the URLs it covers. Its verdicts then serve
as training labels: pattern growth mines the sets of URL tokens associated with each verdict, and
the resulting rules classify the remaining URLs.

As in parallel FP-growth (Li et al., 2008), each rule is grown from its least frequent token, using
that token's conditional pattern base: the more frequent tokens of the URLs that contain it.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from stratafold.scratch import stage, stage_with_totals

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Longer alphanumeric runs are split into multiple tokens to bound the size of a rule.
_TOKEN_PATTERN = r"[\p{L}\p{N}]{1,32}"
_RULE_SCHEMA = "tokens array<string>, verdict string, confidence double, support double, anchor string"


class ListedRule(NamedTuple):
    """An allow/block rule for a host and its subdomains, limited to paths starting with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Support and confidence thresholds for mined rules.

    A rule must correctly classify at least a `min_support` fraction of the distinct labelled URLs,
    and no fewer than `min_urls`. It must also be correct for at least a `min_confidence` fraction
    of the URLs it matches. Support and confidence are computed over all tokens of every URL.
    """

    min_support: float = 0.005
    min_urls: int = 5
    min_confidence: float = 0.9


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    labels: DataFrame | None = None,
    mining: RuleMiningConfig = RuleMiningConfig(),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each page's id, `host`, `path`, listed `rule`, `verdict` and `mined_rule`.

    The longest matching listed rule takes precedence. Otherwise, matching mined rules are ranked by
    confidence, then support. Ties resolve to block, and URLs that match no rule are allowed.
    `labels` optionally supplies extra training examples with `url` and `verdict` columns.

    A URL that is null, empty or missing `://` has an empty host and path and is allowed. URLs of
    any length are matched on all their tokens. Each input row produces one output row, even if its
    id is null or duplicated, but URLs are deduplicated for training. Empty input gives an empty
    result. Other columns are ignored, regardless of their names.
    """
    parsed_df = stage(
        pages.select(col(id_column).alias("id"), *_parse_host_and_path(col(url_column)))
        .withColumns(
            {
                "listed": _match_listed_rule(listed_rules),
                "row": monotonically_increasing_id(),
            }
        )
        .select("row", "id", "host", "path", "listed.*")
    )
    examples = parsed_df.select("host", "path", "verdict")
    if labels is not None:
        examples = examples.union(
            labels.select(*_parse_host_and_path(col("url")), "verdict")
        )
    matches_df = _match_mined_rules(
        parsed_df.where("rule IS NULL"), mine_rules(examples, mining)
    )
    return parsed_df.join(matches_df, "row", "left").select(
        col("id").alias(id_column),
        "host",
        "path",
        "rule",
        coalesce("verdict", "mined.verdict", lit(ALLOW)).alias("verdict"),
        array_join("mined.tokens", " ").alias("mined_rule"),
    )


def mine_rules(
    examples: DataFrame, mining: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine association rules from examples with `host`, `path` and `verdict` columns.

    Each rule has `tokens`, `verdict`, `confidence`, `support` and an `anchor`: its least frequent
    token, used as its inverted index key. A rule is pruned if its confidence is no higher than that
    of a parent rule with one token fewer.
    """
    labelled = stage_with_totals(
        examples.where(col("verdict").isin(ALLOW, BLOCK))
        .distinct()
        .select(
            monotonically_increasing_id().alias("row"),
            _tokenize_url().alias("tokens"),
            "verdict",
        )
        .where("size(tokens) > 0"),
        urls="count(*)",
    )
    n_urls = labelled.totals["urls"]
    min_count = max(math.ceil(mining.min_support * n_urls - 1e-6), mining.min_urls, 1)
    if n_urls < min_count:
        return examples.sparkSession.createDataFrame([], _RULE_SCHEMA)

    url_tokens_df = labelled.rows.select(
        "row", "verdict", explode("tokens").alias("token")
    )
    frequent_tokens_df = stage(
        url_tokens_df.groupBy("token")
        .agg(count("*").alias("urls"))
        .where(col("urls") >= min_count)
    )
    tokens_by_frequency = sort_array(collect_list(struct("urls", "token")), asc=False)[
        "token"
    ]
    transactions_df = (
        url_tokens_df.join(frequent_tokens_df, "token")
        .groupBy("row", "verdict")
        .agg(tokens_by_frequency.alias("items"))
        .groupBy("items")
        .agg(
            *(
                count_if(col("verdict") == verdict).alias(verdict)
                for verdict in (ALLOW, BLOCK)
            )
        )
    )
    pattern_bases_df = (
        transactions_df.select("*", posexplode("items").alias("place", "anchor"))
        .groupBy("anchor", F.slice("items", 1, col("place")).alias("commoner"))
        .agg(*(F.sum(verdict).alias(verdict) for verdict in (ALLOW, BLOCK)))
    )

    def mine_group(pattern_base: pa.Table) -> pa.Table:
        return _mine_anchor_rules(
            pattern_base, n_urls, min_count, mining.min_confidence
        )

    return stage(
        _drop_redundant_rules(
            stage(
                pattern_bases_df.groupBy("anchor").applyInArrow(
                    mine_group, _RULE_SCHEMA
                )
            )
        )
    )


def _mine_anchor_rules(
    pattern_base: pa.Table, n_urls: int, min_count: int, min_confidence: float
) -> pa.Table:
    """Mine one `anchor`'s rules from its prefix paths (`commoner`) and URL counts per verdict."""
    anchor = pattern_base["anchor"][0].as_py()
    prefix_paths = pattern_base["commoner"].combine_chunks()
    dict_array = pc.dictionary_encode(prefix_paths.flatten())
    tokens = dict_array.dictionary.to_pylist()
    item_ids = dict_array.indices.to_numpy()
    row_ids = pc.list_parent_indices(prefix_paths).to_numpy()
    rules = [
        (
            sorted([anchor, *(tokens[item] for item in itemset)]),
            verdict,
            confidence,
            n_positive / n_urls,
            anchor,
        )
        for verdict, opposite in ((ALLOW, BLOCK), (BLOCK, ALLOW))
        for itemset, n_positive, n_negative in _mine_frequent_itemsets(
            row_ids,
            item_ids,
            pattern_base[verdict].to_numpy(),
            pattern_base[opposite].to_numpy(),
            min_count,
        )
        if (confidence := n_positive / (n_positive + n_negative)) >= min_confidence
    ]
    str_type, float_type = pa.string(), pa.float64()
    rule_type = pa.struct(
        dict(
            tokens=pa.list_(str_type),
            verdict=str_type,
            confidence=float_type,
            support=float_type,
            anchor=str_type,
        )
    )
    return pa.Table.from_struct_array(pa.array(rules, rule_type))


def _mine_frequent_itemsets(
    row_ids: np.ndarray,
    item_ids: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
    min_count: int,
) -> Iterator[tuple[tuple[int, ...], float, float]]:
    """Yield itemsets with at least `min_count` true positives, with true and false positive counts.

    Row `row_ids[i]` contains item `item_ids[i]`. `positives` and `negatives` hold each row's URL
    counts for the target and opposite verdicts. Every item in an itemset must exclude a false
    positive that the other items match. Otherwise it cannot raise the confidence of that itemset or
    any superset, so all of them would be pruned as rules. Skipping them avoids enumerating every
    subset of a long path template.
    """
    false_pos_by_itemset = {}

    def grow(
        itemset: tuple[int, ...], row_ids: np.ndarray, item_ids: np.ndarray
    ) -> Iterator[tuple]:
        true_pos = np.bincount(item_ids, positives[row_ids])
        false_pos = np.bincount(item_ids, negatives[row_ids])
        # Items are visited in ascending order and extended only with lower ids, so every itemset is
        # visited after all its subsets.
        for item in np.flatnonzero(true_pos >= min_count).tolist():
            candidate = (*itemset, item)
            subsets = combinations(candidate, len(itemset))
            if all(
                false_pos_by_itemset.get(subset, 0) > false_pos[item]
                for subset in subsets
            ):
                yield candidate, true_pos[item], false_pos[item]
                if false_pos[item]:
                    false_pos_by_itemset[candidate] = false_pos[item]
                    mask = (item_ids < item) & np.isin(
                        row_ids, row_ids[item_ids == item]
                    )
                    yield from grow(candidate, row_ids[mask], item_ids[mask])

    if positives.sum() >= min_count:
        false_pos_by_itemset[()] = negatives.sum()
        yield (), positives.sum(), negatives.sum()
        yield from grow((), row_ids, item_ids)


def _parse_host_and_path(url: Column) -> list[Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return [lowercase_host.alias("host"), path.alias("path")]


def _match_listed_rule(rules: Sequence[ListedRule]) -> Column:
    """Return the `rule` and `verdict` of the longest matching listed rule, or null."""
    host = concat(lit("."), "host")
    path = col("path")
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    match_exprs = [
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in ranked_rules
    ]
    return coalesce(*match_exprs, lit(None)).cast(
        "struct<rule: string, verdict: string>"
    )


def _tokenize_url() -> Column:
    def tokenize(column: str) -> Column:
        tokens = regexp_extract_all(lower(column), lit(_TOKEN_PATTERN), 0)
        return transform(tokens, lambda token: concat(lit(f"{column}:"), token))

    return array_union(tokenize("host"), tokenize("path"))


def _drop_redundant_rules(rules_df: DataFrame) -> DataFrame:
    subsets_df = rules_df.selectExpr(
        "*",
        "explode(transform(tokens, token -> array_remove(tokens, token))) AS shorter",
    )
    parents_df = rules_df.selectExpr(
        "tokens AS shorter", "verdict", "confidence AS achieved"
    )
    redundant_df = subsets_df.join(parents_df, ["shorter", "verdict"]).where(
        "achieved >= confidence"
    )
    return rules_df.join(
        redundant_df.select("tokens", "verdict"), ["tokens", "verdict"], "left_anti"
    )


def _match_mined_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each URL's best matching rule, testing only rules anchored on one of its tokens."""
    url_tokens_df = urls_df.select("row", _tokenize_url().alias("own")).withColumn(
        "anchor", explode("own")
    )
    best_rule = F.max(struct("confidence", "support", "verdict", "tokens")).alias(
        "mined"
    )
    return (
        # The rules are staged, so Spark uses their actual size to decide whether to broadcast them.
        url_tokens_df.join(rules_df, "anchor")
        .where(size(array_except("tokens", "own")) == 0)
        .groupBy("row")
        .agg(best_rule)
    )
