"""Erase patient data from an existing lake after consent is withdrawn."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    to_json,
    upper,
)

from wardlake.functions.columns import ColumnOrName
from wardlake.functions.text import UNKNOWN, stripped
from wardlake.plans.lake_build import READING_RULES, ReadingRules, build_from_raw
from wardlake.plans.outputs import OUTPUTS, TABLES, Lookups
from wardlake.scaling.frames import union_by_name
from wardlake.scaling.joins import build_key_filter
from wardlake.scaling.scratch import checkpoint, create_scratch_dir
from wardlake.schemas import STRING, make_struct_type
from wardlake.sources.deliveries import (
    decode_files,
    decode_labelled_cells,
    assemble_labelled_records,
    load_status,
)
from wardlake.sources.files import is_hidden, map_files, compute_sha256
from wardlake.sources.folder import inspect_entries, load_folder
from wardlake.sources.parts import (
    repartition_evenly,
    explode_file_parts,
    is_split_by_column,
)
from wardlake.sources.rewriting import drop_records, filter_part, concat_parts
from wardlake.storage.lake import OPERATIONS, RAW, Lake
from wardlake.storage.manifest import MANIFEST
from wardlake.storage.raw import RawZone

ID_COLUMNS = ("patient_id", "patientid", "patient_ref")


class IncompleteErasureError(RuntimeError):
    """Raised before erasure starts if the lake contains data that cannot be searched."""


def erase_patients(lake: Lake, lookups: Lookups, requests: DataFrame) -> DataFrame:
    """Delete the rows of each requested ``patient_id`` from the raw files and rebuild the lake.

    IDs are trimmed and uppercased for matching; rows with a missing ID are never erased. Returns
    before and after row counts and the remaining patient count for each table and raw dataset.
    An interrupted erasure is safe to rerun.

    Only supports lakes created by :func:`~wardlake.plans.lake_build.build_lake`. Any other content,
    such as a corrupt file or a live table, raises :class:`IncompleteErasureError`. The input folder
    is not modified, so a later build from it restores any erased records it still contains.
    """
    raw_zone = RawZone(lake)
    raw_files_df = raw_zone.files()
    inspected_df = checkpoint(
        inspect_entries(raw_files_df.drop("sha256_checksum")).filter(~is_hidden())
    )
    _check_lake_searchable(
        lake, raw_files_df.join(inspected_df.drop("modified_at"), "file_path")
    )
    load_report_df = checkpoint(lake.read(OPERATIONS, "load_report"))
    counts_before_df = checkpoint(
        _count_rows_and_patients(lake, load_report_df).select(
            "zone", "table_name", "rows"
        )
    )

    files_df = inspected_df.join(
        raw_files_df.select("file_path", "file_uri"), "file_path"
    )
    _delete_requested_records(files_df.filter(load_status() == "loaded"), requests)
    raw_zone.record_changed_copies()
    build_from_raw(load_report_df, lookups, lake, rules=ReadingRules.of(lake))
    return counts_before_df.join(
        _count_rows_and_patients(lake, load_report_df), ["zone", "table_name"]
    ).toDF("zone", "table_name", "rows_before", "rows_after", "patients_after")


def _check_lake_searchable(lake: Lake, files_df: DataFrame) -> None:
    is_unsearchable = (load_status() != "loaded") & (col("size_bytes") > 0) | isnull(
        "file_uri"
    )
    unsearchable_paths = [
        f"{RAW}/{file.file_path}"
        for file in files_df.filter(is_unsearchable).select("file_path").take(3)
    ]
    managed_paths = {
        f"{output.zone}/{output.table.partition('/')[0]}"
        for output in OUTPUTS.values()
        if lake.is_complete(output.zone, output.table)
    }
    managed_paths |= {f"{RAW}/files", f"{RAW}/archive"}
    managed_paths |= {f"{OPERATIONS}/load_report", f"{OPERATIONS}/{READING_RULES}"}
    unsearchable_paths += [
        path for path in lake.root.glob("*/*") if path not in managed_paths
    ]
    if unsearchable_paths := [
        path
        for path in unsearchable_paths
        if not path.endswith((f"/{MANIFEST}", "/_withdrawn"))
    ]:
        raise IncompleteErasureError(
            f"Patients could remain in {', '.join(unsearchable_paths)}"
        )


def _normalize_patient_id(patient_id: ColumnOrName) -> Column:
    return upper(stripped(patient_id)).alias("id")


def _delete_requested_records(files_df: DataFrame, requests: DataFrame) -> None:
    """Delete requested records, splitting large files across tasks and rewriting small ones whole.

    Each file is replaced atomically, so an interrupted erasure neither loses nor duplicates rows.
    """
    scratch_dir = str(create_scratch_dir(files_df.sparkSession, "erasure"))

    def get_part_uri(file: dict, part: int) -> str:
        return f"{scratch_dir}/{file['file_path']}/{part}"

    def write_filtered_part(part: dict) -> list[dict]:
        filter_part(part, set(part["numbers"] or ()), get_part_uri(part, part["part"]))
        return []

    def rewrite_file(file: dict) -> list[dict]:
        # A retried task must not apply stale record numbers to an already rewritten file.
        if compute_sha256(file) != file["sha256_checksum"]:
            return []
        if file["parts"] > 1:
            concat_parts(
                file, [get_part_uri(file, part) for part in range(file["parts"])]
            )
        else:
            drop_records(file, set(file["numbers"]))
        return []

    def run_on_executors(action: Callable[[dict], list[dict]], df: DataFrame) -> None:
        result_df = map_files(
            checkpoint(repartition_evenly(df)),
            action,
            make_struct_type(file_path=STRING),
        )
        result_df.write.save(format="noop", mode="append")

    parts_df = explode_file_parts(files_df).withColumn("name", _part_name())
    marked_parts_df = checkpoint(
        parts_df.join(_find_requested_records(files_df, requests), "name", "left")
    )
    affected_paths_df = marked_parts_df.filter(isnotnull("numbers")).select("file_path")
    run_on_executors(
        write_filtered_part,
        marked_parts_df.filter(isnotnull("span")).join(
            affected_paths_df, "file_path", "left_semi"
        ),
    )

    affected_files_df = files_df.select(
        "file_path",
        "file_uri",
        "file_format",
        "sha256_checksum",
        size("spans").alias("parts"),
    ).join(affected_paths_df, "file_path", "left_semi")
    unsplit_files_df = marked_parts_df.filter(isnull("span")).select(
        "file_path", "numbers"
    )
    run_on_executors(
        rewrite_file, affected_files_df.join(unsplit_files_df, "file_path", "left")
    )


def _part_name() -> Column:
    return to_json(struct("file_path", "part"))


def _find_requested_records(files_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ``name`` of each affected file part and the record ``numbers`` to delete in it."""
    filter_requested_ids = build_key_filter(
        checkpoint(requests.select(_normalize_patient_id("patient_id")).distinct())
    )
    id_schema = make_struct_type(**dict.fromkeys(ID_COLUMNS, STRING))

    def find_matches(df: DataFrame, record_key: str) -> DataFrame:
        return (
            df.select("file_path", record_key, explode(array("record.*")).alias("id"))
            .filter(col("id") != UNKNOWN)
            .withColumn("id", _normalize_patient_id("id"))
            .transform(filter_requested_ids)
            .select("file_path", record_key)
        )

    parts_df = explode_file_parts(files_df.filter(~is_split_by_column())).withColumn(
        "file_path", _part_name()
    )
    matched_records_df = find_matches(
        decode_files(parts_df, id_schema, checked=True), "record_no"
    )
    cells_df = decode_labelled_cells(
        explode_file_parts(files_df.filter(is_split_by_column()))
    )
    labels_df = find_matches(
        assemble_labelled_records(
            cells_df.filter(col("name").isin(*ID_COLUMNS)), id_schema
        ),
        "label",
    )
    matched_cells_df = cells_df.join(labels_df, labels_df.columns, "left_semi").select(
        _part_name(), "record_no"
    )
    return (
        matched_records_df.union(matched_cells_df)
        .groupBy(col("file_path").alias("name"))
        .agg(collect_set("record_no").alias("numbers"))
    )


def _count_rows_and_patients(lake: Lake, built_from: DataFrame) -> DataFrame:
    """Count the stored rows and distinct patients in every table and raw dataset."""
    raw_zone = RawZone(lake)
    raw_files_df = raw_zone.files().join(built_from, "file_path", "left_semi")
    inspected_df = checkpoint(inspect_entries(raw_files_df, read_all_rows=False))
    datasets = load_folder(lake.spark, raw_zone.folder, inspected_df).tables
    locations = [(output.zone, output.table) for output in TABLES]
    tables = {(RAW, name): df for name, df in datasets.items()}
    tables |= {
        location: lake.read(*location)
        for location in locations
        if lake.is_complete(*location)
    }

    def compute_counts(location: tuple[str, str], df: DataFrame) -> DataFrame:
        id_columns = [name for name in ID_COLUMNS if name in df.columns]
        patient_count = (
            count_distinct(coalesce(*id_columns))
            if id_columns
            else lit(None).cast("bigint")
        )
        counts_df = df.agg(*map(lit, location), count("*"), patient_count)
        return counts_df.toDF("zone", "table_name", "rows", "patients")

    return union_by_name(
        compute_counts(location, df) for location, df in tables.items()
    )
