"""End-to-end lake builds from tables, mixed-format files and deliveries, and after interruption."""

import json
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import (
    to_csv_bytes,
    to_json_bytes,
    to_parquet_bytes,
    to_quoted_csv_bytes,
)
from tests.support import (
    assert_tables_equal,
    collect_multiset,
    open_database,
    values,
    write_files,
)
from wardlake import cli, schemas
from wardlake.jobs.lake import build_refined_zone_manifest
from wardlake.jobs.sql import render_query
from wardlake.operators.cleaning import DuplicateColumnError
from wardlake.plans import outputs
from wardlake.sources.deliveries import load_deliveries
from wardlake.sources.files import list_files
from wardlake.sources.folder import load_folder
from wardlake.storage.lake import CONSUMPTION, RAW, REFINED, Lake

# Tables whose SQL query is named after a job rather than the table.
TABLE_QUERY_NAMES = {
    "patients": "unify_patients",
    "genomics_filtered": "filter_genomics",
    "lab_results": "refine_lab_results",
    "final_dataset": "patient_wide_table",
}


class FailingLake(Lake):
    """A lake that interrupts the build after a partial write of the lab results."""

    def write(self, zone, table, df, *args):
        if table == outputs.LAB_RESULTS.table:
            df.limit(5).write.parquet(
                str(self.path(zone, table)), partitionBy="test_name"
            )
            raise InterruptedError
        return super().write(zone, table, df, *args)


def assert_lake_matches_sql(lake, database, tables):
    for output in tables:
        query_name = TABLE_QUERY_NAMES.get(
            output.table, output.table.removeprefix("charts/")
        )
        expected = database.sql(render_query(query_name)).to_arrow_table()
        actual_df = lake.read(output.zone, output.table).select(*expected.column_names)
        assert_tables_equal(actual_df.toArrow(), expected)


@pytest.fixture
def mixed_folder(awkward_dir, tmp_path):
    """Write the edge-case tables as CSV and JSON, plus truncated variants and files to skip."""

    def read_table(name):
        return pq.read_table(f"{awkward_dir}/{name}.parquet")

    limits = {
        row.pop("test_name"): row for row in read_table(schemas.LAB_LIMITS).to_pylist()
    }
    contents = {
        "site_alpha_patients.csv": to_quoted_csv_bytes(
            read_table(schemas.ALPHA_PATIENTS)
        ),
        "site_beta_patients.json": to_json_bytes(
            read_table(schemas.BETA_PATIENTS), indent=2
        ),
        "site_gamma_lab_results.v2.csv": to_csv_bytes(read_table(schemas.LABS)),
        "site_gamma_lab_results.csv": b"Patient Ref,Test Name,note\n\nP1,hba1c\nP2,NA,a\\b\n",
        "diagnoses_icd10.csv": to_csv_bytes(
            read_table(schemas.DIAGNOSES), lineterminator="\n"
        ),
        "medications_log.json": b"[]",
        "genomics_variants.parquet": to_parquet_bytes(read_table(schemas.VARIANTS))[
            :-9
        ],
        "notes.txt": b"not a table",
        "lookups/limits.json": json.dumps(limits).encode(),
        "lookups/chapters.csv": to_csv_bytes(read_table(schemas.CHAPTER_RANGES)),
    }
    (tmp_path / "input/lookups").mkdir(parents=True)
    for name, content in contents.items():
        (tmp_path / "input" / name).write_bytes(content)
    return tmp_path / "input"


def test_folder_and_delivery_loaders_return_same_tables(spark, mixed_folder):
    folder_tables = load_folder(spark, str(mixed_folder)).tables
    files_df = list_files(spark, mixed_folder, lambda name: name != "lookups")
    delivery_tables = load_deliveries(files_df).tables
    assert (
        set(folder_tables)
        == set(delivery_tables)
        == set(schemas.CLINICAL_DATASETS) - {schemas.VARIANTS}
    )
    for dataset, df in delivery_tables.items():
        assert_tables_equal(
            folder_tables[dataset].to(df.schema).toArrow(), df.toArrow()
        )


def test_cli_build_skips_outputs_with_unreadable_inputs(
    mixed_folder, awkward_dir, lake, tmp_path, capsys, caplog
):
    root = str(tmp_path / "lake")
    lookup_args = [f"--lab-limits={mixed_folder}/lookups/limits.json"]
    lookup_args += [f"--chapters={mixed_folder}/lookups/chapters.csv"]
    assert cli.main(["build", str(mixed_folder), root, *lookup_args]) == 0

    stdout = capsys.readouterr().out
    assert "final_dataset" in stdout and "variant_hotspots" not in stdout
    assert (
        "genomics_variants.parquet" in caplog.text and "variant_hotspots" in caplog.text
    )
    assert "gene" not in lake.read(REFINED, "final_dataset").columns
    histograms = outputs.OUTPUTS["charts/lab_histograms"]
    assert_lake_matches_sql(lake, open_database(awkward_dir), [histograms])
    assert lake.read(CONSUMPTION, "diagnosis_frequency").count() == 6
    copied_files = {path.name for path in (tmp_path / "lake/raw/files").iterdir()}
    assert copied_files == {path.name for path in mixed_folder.iterdir()} - {"lookups"}

    assert cli.main(["verify", root, RAW]) == 0
    (tmp_path / "lake/raw/files/medications_log.json").write_text("[{}]")
    assert cli.main(["verify", root, RAW]) == 1


def test_cli_runs_job(spark, awkward_dir, lake, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert "unify_patients" in capsys.readouterr().out
    output_args = [f"--lake={lake.root}", f"--output={tmp_path}/result"]
    assert cli.main(["run", "unify_patients", awkward_dir, *output_args]) == 0
    assert_tables_equal(
        pq.read_table(tmp_path / "result"), lake.read(REFINED, "patients").toArrow()
    )
    with pytest.raises(SystemExit, match="stores no table"):
        cli.main(["run", "gender_split", awkward_dir, *output_args])


def test_refined_manifest_matches_table_row_counts(spark, awkward_dir):
    expected = open_database(awkward_dir).sql(f"""
        SELECT 'lab_results' AS table_name, test_name, count(*) AS row_count,
               true AS checksums_match
        FROM ({render_query("refine_lab_results")}) GROUP BY test_name
        UNION ALL SELECT 'patients', NULL, count(*), true FROM ({render_query("unify_patients")})
        UNION ALL
        SELECT 'genomics_filtered', NULL, count(*), true FROM ({render_query("filter_genomics")})
        """)
    summary_df = build_refined_zone_manifest(spark, awkward_dir).drop("file_count")
    assert_tables_equal(summary_df.toArrow(), expected.to_arrow_table())


def test_custom_schema_casts_undeclared_columns(spark, tmp_path):
    folder = write_files(tmp_path, {"visits.csv": b"Ward,cost,note\n3,1.5,007\nx,,"})
    custom_schemas = {
        "visits": schemas.make_struct_type(ward=schemas.LONG, cost=schemas.DOUBLE)
    }
    visits_df = load_folder(spark, folder, schemas=custom_schemas).tables["visits"]
    assert collect_multiset(visits_df) == Counter([(3, 1.5, "007"), (None, None, None)])
