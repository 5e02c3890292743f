"""Predict the pathogenicity of unclassified alleles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    concat,
    count,
    floor,
    length,
    log2,
    sign,
    when,
)

from wardlake.functions.text import informative
from wardlake.models.training import split_of, trait, with_probability
from wardlake.operators.genomics import (
    ALLELE_COLUMNS,
    BENIGN_LABELS,
    PATHOGENIC_LABELS,
    match_significance_label,
)

# Hold out one in this many loci, together with all of their alleles.
_HOLDOUT_MODULUS = 5


def predict_variant_significance(variants: DataFrame) -> DataFrame:
    """Score every allele by its gene, predicted consequence, variant type and call count.

    The label is the majority class of the allele's classified calls. Significance is never used
    as a feature.
    """
    vote_margin = count(match_significance_label(PATHOGENIC_LABELS)) - count(
        match_significance_label(BENIGN_LABELS)
    )
    alleles = (
        variants.filter(col("locus").isNotNull())
        .groupBy(*ALLELE_COLUMNS)
        .agg(
            when(vote_margin != 0, (vote_margin > 0).cast("int")).alias("label"),
            collect_set(trait("consequence", informative("consequence"))).alias(
                "effects"
            ),
            count("*").alias("calls"),
        )
    )
    length_change = length("alt_allele") - length("ref_allele")
    features = array(
        trait("gene", informative("gene")),
        trait("length change", sign(length_change)),
        trait("keeps frame", length_change % 3 == 0),
        trait(
            "substitution", when(length_change == 0, concat("ref_allele", "alt_allele"))
        ),
        trait("calls", floor(log2("calls"))),
    )
    return with_probability(
        alleles.select(
            *ALLELE_COLUMNS,
            split_of(col("label"), col("locus") % _HOLDOUT_MODULUS == 0).alias("split"),
            "label",
            concat("effects", array_compact(features)).alias("traits"),
        )
    )
