"""Fuzzy record linkage between the acquired store's customers and the warehouse's.

An account is a candidate only if it shares enough for a match: the email, any two fields, or the
birthday plus a name within one edit. The best candidate is found in two steps, avoiding a pairwise
comparison of all accounts that share an email or a birthday:

1. Block on email and on birthday, and find the distinct warehouse names similar to the external one.
2. Generate the external account's match keys from its own name and from each of these variants.
   Accounts that share a key agree on every field in it, so the lowest id can represent them all:
   an account that would score higher is also found under a longer key.

Runtime stays linear even if a third of all accounts are identical or share an email.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.concurrency import parallel_map
from tallyloom.functions.columns import all_not_null, concat_matching_labels, stack_rows
from tallyloom.functions.text import normalize_text, trim_and_lower
from tallyloom.identity.accounts import read_accounts, birthday_or_null
from tallyloom.operators.joins import join_on_id, union_all
from tallyloom.operators.ranking import top_n_per_group
from tallyloom.storage.scratch import materialize

# Each matching field's contribution to the score. Similar names get partial credit.
FIELD_WEIGHTS = {"email": 0.35, "name": 0.3, "birthday": 0.2, "address": 0.15}
# Minimum score to accept a link without review. Requires three fields, or the email and the name.
MATCH_THRESHOLD = 0.6
# Maximum edit distance at which two names are considered similar.
MAX_NAME_EDITS = 2

_BLOCKING_KEY_FIELDS = [
    ("email",),
    *(key for size in (2, 3, 4) for key in combinations(FIELD_WEIGHTS, size)),
]
# Blocking fields for the similar-name search, and the number of edits allowed for each.
_MAX_EDITS_BY_BLOCKING_FIELDS = {
    ("birthday",): 1,
    ("email",): 2,
    ("birthday", "address"): 2,
}
# Similar names have similar prefixes, so truncating keys loses no matches. Scoring uses full names.
_MAX_KEY_CHARS = 48


def customer_fuzzy_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each external customer with its best-matching warehouse customer, if any."""
    warehouse, external = read_accounts(spark, data_dir)
    return link_customers(external, warehouse)


def link_customers(external: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return the best warehouse id per external id, with a `score` from 0 to 1 and its `evidence`.

    `decision` is 'match', 'review' for a weaker link, or 'new' if there is no candidate.
    """
    normalized = [
        _normalize_accounts(external).distinct(),
        _normalize_accounts(warehouse),
    ]
    external_accounts, warehouse_accounts = parallel_map(
        external.sparkSession, materialize, normalized
    )
    scored = _score_pairs(
        _generate_candidate_pairs(external_accounts, warehouse_accounts)
    )
    best_matches = top_n_per_group(
        scored, ["customer_id"], [F.desc("score"), "our_id", "evidence"], 1
    )

    score = F.col("score")
    decision = (
        F.when(score.isNull(), "new")
        .when(score >= MATCH_THRESHOLD, "match")
        .otherwise("review")
    )
    return (
        external_accounts.select("customer_id")
        .distinct()
        .join(best_matches, "customer_id", "left")
        .select(
            F.col("customer_id").alias("external_customer_id"),
            F.col("our_id").alias("warehouse_customer_id"),
            F.zeroifnull(score).alias("score"),
            "evidence",
            decision.alias("decision"),
        )
    )


def _normalize_accounts(accounts: DataFrame) -> DataFrame:
    """Normalize the `fields` to compare, rebalancing first as rows are small but CPU-intensive."""
    fields = F.struct(
        trim_and_lower("customer_email").alias("email"),
        normalize_text("customer_name").alias("name"),
        birthday_or_null().alias("birthday"),
        normalize_text("customer_address").alias("address"),
    )
    normalized = accounts.hint("rebalance").select(
        "customer_id", fields.alias("fields")
    )
    return normalized.withColumn("row_id", F.xxhash64("customer_id", "fields"))


def _generate_candidate_pairs(external: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Pair each external row with the lowest-id warehouse account for each of its match keys."""
    name_variants = _find_similar_names(external, warehouse).join(external, "row_id")
    name_variants = name_variants.withColumn(
        "fields", F.col("fields").withField("name", F.col("name"))
    )
    warehouse = warehouse.withColumnRenamed("customer_id", "our_id")
    warehouse_keys = (
        _build_match_keys(warehouse, "our_id")
        .groupBy("match_key")
        .agg(F.min("our_id").alias("our_id"))
    )
    pairs = (
        join_on_id(
            _build_match_keys(union_all([external, name_variants]), "row_id"),
            warehouse_keys,
            "match_key",
        )
        .select("row_id", "our_id")
        .distinct()
        .join(external.withColumnRenamed("fields", "theirs"), "row_id")
    )
    return join_on_id(
        pairs, warehouse.select("our_id", F.col("fields").alias("ours")), "our_id"
    )


def _hash_blocking_key(fields: Sequence[str]) -> Column:
    return F.when(all_not_null(fields), F.xxhash64(F.lit(",".join(fields)), *fields))


def _build_match_keys(accounts: DataFrame, id_column: str) -> DataFrame:
    """Return one (`id_column`, `match_key`) row per account and non-null match key."""
    key = F.explode(F.array(*map(_hash_blocking_key, _BLOCKING_KEY_FIELDS))).alias(
        "match_key"
    )
    keys = accounts.select(id_column, "fields.*").select(id_column, key)
    return keys.filter(F.isnotnull("match_key"))


def _find_similar_names(external: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return each external `row_id` with the variants of its `name` found in the warehouse.

    Allowing a second edit generates many keys, so it is limited to blocks with several distinct
    names. In a block with a single name, the other fields are enough to rank the accounts.
    """
    warehouse_names = _with_name_blocking_keys(warehouse).drop("row_id").distinct()
    block_sizes = warehouse_names.groupBy("anchor").agg(F.count("*").alias("names"))

    def build_keys(df: DataFrame) -> DataFrame:
        joined = join_on_id(df, block_sizes, "anchor")
        return _build_edit_distance_keys(
            joined.filter((F.col("slips") == 1) | (F.col("names") > 1))
        )

    external_keys = build_keys(_with_name_blocking_keys(external)).select(
        "row_id", "slip_key", F.col("name").alias("own")
    )
    candidates = join_on_id(
        external_keys,
        build_keys(warehouse_names).select("slip_key", "name").distinct(),
        "slip_key",
    )
    is_similar = F.levenshtein("own", "name", MAX_NAME_EDITS) > 0
    return candidates.filter(is_similar).select("row_id", "name").distinct()


def _with_name_blocking_keys(accounts: DataFrame) -> DataFrame:
    blocking_keys = [
        (_hash_blocking_key(fields), F.lit(max_edits))
        for fields, max_edits in _MAX_EDITS_BY_BLOCKING_FIELDS.items()
    ]
    df = accounts.select("row_id", "fields.*")
    df = df.select("row_id", "name", stack_rows(("anchor", "slips"), blocking_keys))
    return df.filter(all_not_null(["name", "anchor"]))


def _build_edit_distance_keys(blocked_names: DataFrame) -> DataFrame:
    """Return one row per symmetric-delete key (`slip_key`); names within `slips` edits share one.

    Two names that differ by one insertion, deletion, substitution or adjacent transposition
    become equal after deleting at most one character from each.
    """
    df = blocked_names.withColumns(
        {"left": F.substring("name", 1, _MAX_KEY_CHARS), "at": F.lit(1)}
    )
    for edit_index in range(max(_MAX_EDITS_BY_BLOCKING_FIELDS.values())):
        past_end = F.length("left") + 1
        start = F.when(F.col("slips") > edit_index, F.least("at", past_end)).otherwise(
            past_end
        )
        df = df.withColumn("at", F.explode(F.sequence(start, past_end)))
        df = df.withColumn("left", F.overlay("left", F.lit(""), "at", 1))
    return df.withColumn("slip_key", F.xxhash64("anchor", "left"))


def _score_pairs(pairs: DataFrame) -> DataFrame:
    external = F.col("theirs")
    warehouse = F.col("ours")
    edits = F.col("edits")
    field_matches = {
        field: external[field] == warehouse[field] for field in FIELD_WEIGHTS
    }
    max_name_length = F.greatest(
        F.length(external["name"]), F.length(warehouse["name"])
    )
    similarity = {
        field: is_match.cast("double") for field, is_match in field_matches.items()
    }
    similarity["name"] = F.when(edits >= 0, 1 - edits / max_name_length)
    score = sum(
        F.zeroifnull(similarity[field]) * weight
        for field, weight in FIELD_WEIGHTS.items()
    )

    # With a threshold, levenshtein runs in linear time and returns -1 if the distance exceeds it.
    distance = F.levenshtein(external["name"], warehouse["name"], MAX_NAME_EDITS)
    return pairs.withColumn("edits", distance).select(
        "customer_id",
        "our_id",
        F.round(score, 3).alias("score"),
        concat_matching_labels(field_matches | {"similar_name": edits > 0}).alias(
            "evidence"
        ),
    )
