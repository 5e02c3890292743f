"""Entity resolution: find patient IDs that refer to the same person."""

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    explode,
    explode_outer,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from wardlake.functions.columns import optimizer_barrier
from wardlake.functions.parsing import parse_date
from wardlake.functions.spelling import (
    MAX_EDITS,
    deletion_variants,
    edit_signatures,
    char_ngrams,
)
from wardlake.functions.text import UNKNOWN, informative, phone_digits
from wardlake.scaling.components import connected_components
from wardlake.scaling.joins import join_hot_keys
from wardlake.scaling.scratch import checkpoint, stage
from wardlake.scaling.settings import get_shuffle_partitions

NAME_COLUMNS = ("first_name", "last_name")
PERSON_COLUMNS = (*NAME_COLUMNS, "born_on")
# Blocks up to this size have fewer pairs than signatures, so their names share one signature.
_SMALL_GROUP_SIZE = 16
# Buckets above this size are split using more selective signatures.
_LARGE_BUCKET_THRESHOLD = 32
# Those signatures are deletion variants up to this name length, and the rarest n-grams beyond it.
_LONG_TEXT_LENGTH = 64
_NGRAM_SIZE = 8
_SPELLINGS_PER_SPLIT = 256


def normalize_patient_details(patients: DataFrame) -> DataFrame:
    """Drop rows without a patient ID and normalize the fields used for matching.

    Names and city are case-folded, the phone is reduced to its digits, and ``born_on`` is added.
    Uninformative values become null.
    """
    normalizers = {
        "first_name": informative,
        "last_name": informative,
        "city": informative,
        "phone": phone_digits,
    }
    return patients.filter(col("patient_id") != UNKNOWN).withColumns(
        {
            name: func(name)
            for name, func in normalizers.items()
            if name in patients.columns
        }
        | {"born_on": parse_date("birth_date")}
    )


def find_duplicate_candidates(patients: DataFrame) -> DataFrame:
    """Find all ID pairs with the same birth date, one equal name and the other within two edits.

    Blocking on birth date and one name is not enough, as a placeholder date can put millions of
    records in a block. Each distinct spelling gets signatures shared by all of its near matches.
    Edit distance is computed only for spellings with a common signature, and IDs are joined last.
    """
    details = normalize_patient_details(patients).select("patient_id", *PERSON_COLUMNS)
    people = (
        checkpoint(details)
        .dropna()
        .select("patient_id", struct(*PERSON_COLUMNS).alias("person"))
    )
    person_counts = checkpoint(people.groupBy("person").count())
    exact_matches = person_counts.filter(col("count") > 1).select(
        "person", "person", lit(0)
    )
    matches = _find_fuzzy_matches(person_counts).union(exact_matches)

    with_left_ids = join_hot_keys(people.toDF("left_id", "left"), matches, ["left"])
    left_id = col("left_id")
    right_id = col("right_id")
    return (
        join_hot_keys(people.toDF("right_id", "right"), with_left_ids, ["right"])
        .filter((col("name_distance") > 0) | (left_id < right_id))
        .select(
            least(left_id, right_id).alias("patient_id_a"),
            greatest(left_id, right_id).alias("patient_id_b"),
            "name_distance",
        )
    )


def link_identities(patients: DataFrame) -> DataFrame:
    """Transitively cluster IDs that share a full name and birth date, or a phone number.

    Each ID is linked only to the smallest ID with the same match key, avoiding all-pairs edges.
    """
    details = normalize_patient_details(patients).select(
        "patient_id", *PERSON_COLUMNS, "phone"
    )
    details = checkpoint(details.distinct())
    match_keys = (
        details.dropna(subset=list(PERSON_COLUMNS))
        .select("patient_id", to_json(struct(*PERSON_COLUMNS)).alias("clue"))
        .union(details.select("patient_id", "phone").dropna())
    )
    shared_keys = (
        match_keys.groupBy("clue")
        .agg(
            F.min("patient_id").alias("first_id"), F.max("patient_id").alias("last_id")
        )
        .filter(col("first_id") != col("last_id"))
    )
    edges = join_hot_keys(match_keys, shared_keys, ["clue"]).select(
        "patient_id", "first_id"
    )
    components = connected_components(edges).toDF("patient_id", "person_id")
    component_sizes = components.groupBy("person_id").agg(
        (count("*") + 1).alias("id_count")
    )
    linked = join_hot_keys(components, component_sizes, ["person_id"]).unionByName(
        component_sizes.withColumn("patient_id", col("person_id"))
    )
    return (
        details.select("patient_id")
        .distinct()
        .join(linked, "patient_id", "left")
        .select(
            "patient_id",
            coalesce("person_id", "patient_id").alias("person_id"),
            coalesce("id_count", lit(1)).alias("id_count"),
        )
    )


def generate_candidate_pairs(distinct_people: DataFrame) -> DataFrame:
    """Generate unique (``left``, ``right``) candidate pairs of different ``person`` values.

    A long name's initial signatures are its three segments, which many names may share. Names in
    oversized buckets are rebucketed on signatures that only near matches share. A matching pair
    either shares a small bucket or has both names rebucketed, so no match is lost.
    """
    blocking_structs = (
        struct(
            xxhash64(lit(exact_col), "person.born_on", f"person.{exact_col}").alias(
                "block"
            ),
            col(f"person.{fuzzy_col}").alias("varied"),
        )
        for exact_col, fuzzy_col in permutations(NAME_COLUMNS)
    )
    people = distinct_people.select("person", xxhash64("person").alias("spelling"))
    names = people.select("spelling", inline(array(*blocking_structs)))
    shared_blocks = names.groupBy("block").count().filter(col("count") > 1)
    blocked = checkpoint(join_hot_keys(names, shared_blocks, ["block"]))
    signatures = when(col("count") > _SMALL_GROUP_SIZE, edit_signatures(col("varied")))
    buckets = _bucket_by_signature(
        blocked.withColumn("signature", explode_outer(signatures))
    )

    oversized = buckets.filter(col("size") > _LARGE_BUCKET_THRESHOLD)
    if not oversized.isEmpty():
        name_keys = ["block", "spelling"]
        small = buckets.filter(col("size") <= _LARGE_BUCKET_THRESHOLD)
        retained = small.join(
            small.join(oversized, name_keys, "left_anti"), "key", "left_semi"
        )
        skewed = blocked.join(oversized, name_keys, "left_semi")
        repartitioned = checkpoint(
            skewed.repartition(get_shuffle_partitions(skewed.sparkSession), "spelling")
        )
        buckets = checkpoint(retained).unionByName(
            _bucket_by_signature(_with_ngram_signatures(repartitioned))
        )

    num_salts = ceil(col("size") / _SPELLINGS_PER_SPLIT)
    salted = buckets.select("key", "size", pmod("spelling", num_salts), "spelling")
    replicated = buckets.select(
        "key", "size", explode(sequence(lit(0), num_salts - 1)), "spelling"
    )
    join_keys = ["key", "size", "piece"]
    return (
        salted.toDF(*join_keys, "one")
        .join(replicated.toDF(*join_keys, "other").hint("shuffle_hash"), join_keys)
        .filter(col("one") < col("other"))
        .select("one", "other")
        .distinct()
        .join(people.toDF("left", "one"), "one")
        .join(people.toDF("right", "other"), "other")
        .select("left", "right")
    )


def _bucket_by_signature(signatures: DataFrame) -> DataFrame:
    """Bucket spellings by block and signature, dropping singleton buckets.

    Each row gets its bucket's hashed ``key`` and ``size``.
    """
    keyed = stage(
        signatures.select(
            xxhash64("block", "signature").alias("key"), "block", "spelling"
        )
    )
    sizes = keyed.groupBy("key").agg(count("*").alias("size")).filter(col("size") > 1)
    return checkpoint(join_hot_keys(keyed, sizes, ["key"]))


def _with_ngram_signatures(names: DataFrame) -> DataFrame:
    """Generate signatures: deletion variants for short names and the rarest n-grams for long ones.

    Long names keep one more n-gram than two edits can change (prefix filtering).
    """
    fuzzy_name = col("varied")
    name_keys = ["block", "spelling"]
    deletion_signatures = names.filter(
        length(fuzzy_name) <= _LONG_TEXT_LENGTH + MAX_EDITS
    ).select(
        *name_keys,
        explode(array_distinct(deletion_variants(fuzzy_name))).alias("signature"),
    )
    ngrams = names.filter(length(fuzzy_name) > _LONG_TEXT_LENGTH).select(
        *name_keys, explode(char_ngrams(fuzzy_name, _NGRAM_SIZE)).alias("signature")
    )
    ngram_keys = ["block", "signature"]
    rarity_rank = row_number().over(
        Window.partitionBy(*name_keys).orderBy("count", "signature")
    )
    rarest_ngrams = (
        join_hot_keys(ngrams, ngrams.groupBy(*ngram_keys).count(), ngram_keys)
        .withColumn("rarity", rarity_rank)
        .filter(col("rarity") <= MAX_EDITS * _NGRAM_SIZE + 1)
    )
    return deletion_signatures.union(rarest_ngrams.select(*deletion_signatures.columns))


def _find_fuzzy_matches(distinct_people: DataFrame) -> DataFrame:
    """Return each non-exact match once, as ``left``, ``right`` and ``name_distance``.

    Blocks and signatures are hashed to reduce shuffle size, so every candidate pair is verified
    against the original values to rule out hash collisions.
    """
    left, right = col("left"), col("right")
    first_edits, last_edits = (
        levenshtein(left[name], right[name], MAX_EDITS) for name in NAME_COLUMNS
    )
    distance = when(left.first_name == right.first_name, last_edits).when(
        left.last_name == right.last_name, first_edits
    )
    return (
        generate_candidate_pairs(distinct_people)
        .filter(datediff(left.born_on, right.born_on) == 0)
        .withColumn("name_distance", optimizer_barrier(distance))
        .filter(col("name_distance") > 0)
    )
