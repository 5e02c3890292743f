"""Probabilistic record linkage of registrations across two sites (Fellegi and Sunter, 1969).

Each pair of registrations has an agreement pattern made of two bit masks: the fields present in
both records, and the subset of those that agree. The model needs the number of pairs with each
pattern, which is computed without materialising pairs. Pairs that agree on at least a given set of
fields are counted by grouping on that set and multiplying the per-site group sizes;
inclusion-exclusion then gives the exact pattern counts.

All registrations in a group share the value of its most selective field, called the anchor.
Partitioning by anchor shuffles a registration once per field rather than once per field subset,
and lets its groups be aggregated within each partition.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    getbit,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from wardlake.operators.identity import normalize_patient_details
from wardlake.operators.patients import SITES
from wardlake.scaling.components import connected_components
from wardlake.scaling.joins import find_skewed_keys, join_hot_keys
from wardlake.scaling.ordering import last_per_key
from wardlake.scaling.scratch import checkpoint, stage
from wardlake.scaling.settings import get_shuffle_partitions

MATCH_FIELDS = ("first_name", "last_name", "born_on", "phone", "city")
MIN_PROBABILITY = 0.05
SAME_PERSON_PROBABILITY = 0.5

_FIELD_MASKS = range(2 ** len(MATCH_FIELDS))
_MASK_BITS = np.array(
    [[mask >> bit & 1 for bit in range(len(MATCH_FIELDS))] for mask in _FIELD_MASKS]
)
_MAX_ITERATIONS = 1000
_FIELDS_BY_SELECTIVITY = ("phone", "born_on", "last_name", "first_name", "city")
_ANCHORED_ROWS_PER_TASK = 150_000


@dataclass(frozen=True)
class MatchModel:
    """Fitted parameters of the Fellegi-Sunter model.

    For each field present in both records, ``m`` is the probability of agreement for a match and
    ``u`` for a non-match. ``prior`` is the proportion of all pairs that are matches.
    """

    m: np.ndarray
    u: np.ndarray
    prior: float

    def field_weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each field's agreement and disagreement weights as log2 likelihood ratios."""
        return np.log2(self.m / self.u), np.log2((1 - self.m) / (1 - self.u))

    def probabilities(self) -> np.ndarray:
        """Return match probabilities, indexed by compared-field mask and agreement mask."""
        agreement_weights, disagreement_weights = self.field_weights()
        weights = (_MASK_BITS @ disagreement_weights)[:, None] + _MASK_BITS @ (
            agreement_weights - disagreement_weights
        )
        odds = self.prior / (1 - self.prior) * 2**weights
        return odds / (1 + odds)


def match_registrations(
    registrations: DataFrame,
    min_probability: float = MIN_PROBABILITY,
    same_person_threshold: float = SAME_PERSON_PROBABILITY,
) -> DataFrame:
    """List every id in each agreement group whose score is at least ``min_probability``.

    A group's score is a lower bound on the match probability of its cross-site pairs, and a pair's
    exact score is that of its highest-scoring shared group. This represents all probable pairs
    with a row count linear in the number of ids. ``person_id`` is the smallest id in the connected
    component formed by groups scoring at least ``same_person_threshold``.

    Ids are never used as match features. A field missing on either side does not affect the
    score, and its ``same_`` column is null.
    """
    profiles = stage(
        normalize_patient_details(registrations.filter(col("site").isin(*SITES)))
        .select("site", "patient_id", *MATCH_FIELDS)
        .distinct()
    )
    groups = stage(find_agreement_groups(profiles))
    model = fit_match_model(count_agreement_patterns(groups))
    candidate_masks = [
        mask
        for mask in _FIELD_MASKS[1:]
        if model.probabilities()[mask, mask] >= min_probability
    ]
    qualifying_groups = _score_groups(
        groups.filter(col("mask").isin(candidate_masks)), model
    ).filter(col("match_probability") >= min_probability)
    # Deduplicate groups: registrations that agree on several fields form one for each field subset.
    groups_with_id = qualifying_groups.withColumn(
        "group_id", xxhash64(*(f"{site}.members" for site in SITES))
    )
    best_groups = last_per_key(
        groups_with_id, ["group_id"], struct("match_weight", "mask")
    )

    match_columns = [
        *(f"same_{field}" for field in MATCH_FIELDS),
        "match_weight",
        "match_probability",
    ]
    min_patient_id = least(*(f"{site}.first_id" for site in SITES)).alias("leader")
    site_groups = best_groups.select(
        "anchor",
        "mask",
        "key",
        "group_id",
        min_patient_id,
        *match_columns,
        inline(array(*SITES)),
    )
    members = stage(
        _members(stage(site_groups), profiles, candidate_masks)
        .select("site", "patient_id", "group_id", "leader", *match_columns)
        .distinct()
    )
    edges = members.filter(col("match_probability") >= same_person_threshold).select(
        "patient_id", "leader"
    )
    person_ids = connected_components(edges).toDF("patient_id", "person_id")
    return join_hot_keys(members, person_ids, ["patient_id"], "left").select(
        "site",
        "patient_id",
        coalesce("person_id", "patient_id").alias("person_id"),
        "group_id",
        *match_columns,
    )


def find_agreement_groups(profiles: DataFrame) -> DataFrame:
    """Find cross-site groups of registrations that agree on the fields in ``mask``.

    Within a group, registrations from the same site have the same fields ``present``, so all of
    its ``pairs`` share one ``compared`` mask.
    """
    spark = profiles.sparkSession
    anchored_profiles = _explode_anchors(profiles, _FIELD_MASKS)
    skewed_keys = find_skewed_keys(
        anchored_profiles.groupBy("anchor").count(), ["anchor"], col("count")
    )
    skewed_anchors = broadcast(checkpoint(skewed_keys.select("anchor")))
    num_partitions = max(
        get_shuffle_partitions(spark),
        profiles.count() * len(MATCH_FIELDS) // _ANCHORED_ROWS_PER_TASK,
    )
    in_left_site, in_right_site = (
        bool_or(col("site") == site).over(Window.partitionBy("anchor"))
        for site in SITES
    )
    non_skewed_profiles = (
        anchored_profiles.join(skewed_anchors, "anchor", "left_anti")
        .repartition(num_partitions, "anchor")
        .withColumn("at_both", in_left_site & in_right_site)
        .filter("at_both")
    )
    # Partitioning by a skewed anchor would overload one task, so its groups use map-side aggregation.
    return _aggregate_agreement_groups(non_skewed_profiles).union(
        _aggregate_agreement_groups(
            anchored_profiles.join(skewed_anchors, "anchor", "left_semi")
        )
    )


def _aggregate_agreement_groups(anchored_profiles: DataFrame) -> DataFrame:
    site_groups = (
        _explode_blocking_keys(anchored_profiles, _FIELD_MASKS)
        .groupBy("anchor", "mask", "key", "site", "present")
        .agg(
            count("*").cast("decimal(18,0)").alias("size"),
            bit_xor("profile").alias("members"),
            F.min("patient_id").alias("first_id"),
        )
    )
    site_summary = struct("site", "present", "size", "members", "first_id")
    groups = site_groups.groupBy("anchor", "mask", "key").agg(
        collect_list(site_summary).alias("sides")
    )

    def explode_site_groups(site: str) -> Column:
        return explode(F.filter("sides", lambda site_group: site_group["site"] == site))

    for site in SITES:
        groups = groups.withColumn(site, explode_site_groups(site))
    left, right = map(col, SITES)
    return groups.drop("sides").withColumns(
        {
            "compared": left["present"].bitwiseAND(right["present"]),
            "pairs": left["size"] * right["size"],
        }
    )


def count_agreement_patterns(groups: DataFrame) -> np.ndarray:
    """Count cross-site pairs per exact pattern, indexed by compared-field mask and agreement mask."""
    counts = np.zeros((len(_FIELD_MASKS), len(_FIELD_MASKS)), object)
    for compared_mask, mask, inclusive_count in (
        groups.groupBy("compared", "mask").sum("pairs").collect()
    ):
        counts[compared_mask, mask] = int(inclusive_count)
    for bit in range(len(MATCH_FIELDS)):
        for mask in _FIELD_MASKS:
            if not mask >> bit & 1:
                counts[:, mask] -= counts[:, mask | 1 << bit]
    return counts.astype(float).clip(0)


def fit_match_model(counts: np.ndarray) -> MatchModel:
    """Estimate the model from pattern counts alone, by expectation-maximisation."""

    def compute_agreement_rates(pair_counts: np.ndarray) -> np.ndarray:
        # Add a pseudocount of 0.5 to each outcome so that no rate is exactly 0 or 1.
        return (pair_counts.sum(axis=0) @ _MASK_BITS + 0.5) / (
            pair_counts.sum(axis=1) @ _MASK_BITS + 1
        )

    def estimate_model(match_counts: np.ndarray) -> MatchModel:
        m = compute_agreement_rates(match_counts)
        u = compute_agreement_rates(counts - match_counts)
        return MatchModel(
            np.maximum(m, u), u, (match_counts.sum() + 0.5) / (counts.sum() + 1)
        )

    model = estimate_model(counts * (_MASK_BITS.mean(axis=1) > 0.5))
    for _ in range(_MAX_ITERATIONS):
        model, previous_model = estimate_model(counts * model.probabilities()), model
        if np.allclose(
            model.probabilities(), previous_model.probabilities(), rtol=1e-6, atol=0
        ):
            break
    return model


def _score_groups(groups: DataFrame, model: MatchModel) -> DataFrame:
    def is_bit_set(mask: str, bit: int) -> Column:
        return getbit(mask, lit(bit)) == 1

    agreement_flags = {
        f"same_{field}": when(is_bit_set("compared", bit), is_bit_set("mask", bit))
        for bit, field in enumerate(MATCH_FIELDS)
    }
    match_weight = sum(
        when(agrees, float(agreement_weight))
        .when(~agrees, float(disagreement_weight))
        .otherwise(0.0)
        for agrees, agreement_weight, disagreement_weight in zip(
            agreement_flags.values(), *model.field_weights()
        )
    )
    odds_against = F.pow(2.0, math.log2((1 - model.prior) / model.prior) - match_weight)
    return groups.withColumns(
        agreement_flags
        | {"match_weight": match_weight, "match_probability": 1 / (1 + odds_against)}
    )


def _members(
    site_groups: DataFrame, profiles: DataFrame, masks: list[int]
) -> DataFrame:
    """Expand per-site groups to one row per ``patient_id``. Only multi-member groups need a join."""
    singletons = site_groups.filter(col("size") == 1).withColumn(
        "patient_id", col("first_id")
    )
    multi_member_groups = site_groups.filter(col("size") > 1)
    anchors = multi_member_groups.select("anchor").distinct()
    candidates = stage(
        join_hot_keys(_explode_anchors(profiles, masks), anchors, ["anchor"])
    )
    join_keys = ["mask", "key", "site", "present"]
    joined_members = join_hot_keys(
        _explode_blocking_keys(candidates, masks).select(*join_keys, "patient_id"),
        multi_member_groups,
        join_keys,
    )
    return singletons.unionByName(joined_members)


def _get_lead_field_rank(mask: int) -> int:
    """Return the rank of the most selective field in ``mask``. The empty mask ranks last."""
    field_bits = [
        mask >> MATCH_FIELDS.index(field) & 1 for field in _FIELDS_BY_SELECTIVITY
    ]
    return [*field_bits, 1].index(1)


def _explode_anchors(profiles: DataFrame, masks: list[int] | range) -> DataFrame:
    """Emit one row per profile and non-null ``lead`` field of ``masks``, hashed as ``anchor``."""
    lead_values = [*map(col, _FIELDS_BY_SELECTIVITY), lit("")]
    lead_hashes = (
        when(isnotnull(value), xxhash64("lead", value)) for value in lead_values
    )
    anchor = coalesce(
        *(
            when(col("lead") == rank, lead_hash)
            for rank, lead_hash in enumerate(lead_hashes)
        )
    )
    lead_ranks = lit(sorted(set(map(_get_lead_field_rank, masks)))).cast("array<int>")
    exploded_profiles = profiles.withColumn("lead", explode(lead_ranks))
    return exploded_profiles.withColumn("anchor", anchor).filter(isnotnull("anchor"))


def _explode_blocking_keys(
    anchored_profiles: DataFrame, masks: list[int] | range
) -> DataFrame:
    """Emit one row per profile and mask with no missing fields, hashing their values as ``key``."""
    masks_by_lead = (
        lit([mask for mask in masks if _get_lead_field_rank(mask) == rank]).cast(
            "array<int>"
        )
        for rank in range(len(MATCH_FIELDS) + 1)
    )
    present_mask = sum(
        isnotnull(field).cast("int") * 2**bit for bit, field in enumerate(MATCH_FIELDS)
    )
    profile_hash = xxhash64("patient_id", present_mask, *MATCH_FIELDS).alias("profile")
    field_hashes = (xxhash64(field).alias(field) for field in MATCH_FIELDS)
    masked_hashes = (
        getbit("mask", lit(bit)) * col(field) for bit, field in enumerate(MATCH_FIELDS)
    )
    return (
        anchored_profiles.select(
            "lead",
            "anchor",
            "site",
            "patient_id",
            profile_hash,
            present_mask.alias("present"),
            *field_hashes,
        )
        .withColumn("mask", explode(get(array(*masks_by_lead), "lead")))
        .filter(col("mask").bitwiseAND(col("present")) == col("mask"))
        .withColumn("key", xxhash64(*masked_hashes))
        .drop("lead", *MATCH_FIELDS)
    )
