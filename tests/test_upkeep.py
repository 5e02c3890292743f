"""Tests for type inference, lineage, comparison, compaction and erasure on synthetic data."""

import hashlib
import json
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.support import collect_multiset, count_shuffled_rows, values, write_files
from tests.test_deliveries import create_landing_files_df
from wardlake.functions.parsing import OPTIONAL_TIME_FORMAT
from wardlake.jobs.governance import publish_research_extract
from wardlake.operators.cleaning import DuplicateColumnError
from wardlake.plans import erasure
from wardlake.plans.dates import standardize_dates
from wardlake.plans.inference import store_typed_datasets, get_typed_table_name
from wardlake.plans.lineage import store_lineage, trace_flags
from wardlake.scaling.settings import PART_BYTES
from wardlake.schemas import (
    LABS,
    MEDICATIONS,
    STRING,
    TIMESTAMP_NTZ,
    VARIANTS,
    LONG,
    make_struct_type,
)
from wardlake.sources.column_json import find_malformed_column_json, parse_column_json
from wardlake.sources.files import list_files, map_files
from wardlake.sources.folder import inspect_entries
from wardlake.storage.lake import QUARANTINE, REFINED


def test_dates_are_parsed_with_first_matching_format(spark, lake):
    date_strings = [
        " 2024.01.31T10:00:00",
        "01/02/2024",
        "02/02/2024",
        "31/01/2024",
        "2024.02.30",
        None,
    ]
    datasets = {
        "visits": spark.createDataFrame(
            [(text,) for text in date_strings], "day string"
        )
    }
    date_formats = [f"yyyy.MM.dd{OPTIONAL_TIME_FORMAT}", "MM/dd/yyyy", "dd/MM/yyyy"]
    report_df = standardize_dates(datasets, date_formats, lake, {"visits": ["day"]})
    assert collect_multiset(
        report_df, "spelling_no", "value_count", "ambiguous_count", "earliest"
    ) == Counter(
        [
            (0, 2, 0, None),
            (1, 1, 0, datetime(2024, 1, 31, 10)),
            (2, 2, 1, datetime(2024, 1, 2)),
            (3, 1, 0, datetime(2024, 1, 31)),
        ]
    )
    assert lake.read(REFINED, "dated/visits").filter("day_at IS NOT NULL").count() == 4


def test_column_json_aligns_values_by_row_label(spark):
    valid_json = (
        b'{"Id": {"b": 2.0, "a": "x"}, "dose": {"a": "", "b": null}, "other": {"c": 1}}'
    )
    files_df = create_landing_files_df(
        spark,
        {"good": valid_json, "empty": b"{}", "rows": b"[{}]", "cut": valid_json[:-1]},
    )
    assert collect_multiset(
        parse_column_json(
            files_df, make_struct_type(id=LONG, dose=STRING, at=TIMESTAMP_NTZ)
        )
    ) == Counter(
        ("good", *row, None)
        for row in [("a", None, ""), ("b", 2, None), ("c", None, None)]
    )
    assert values(find_malformed_column_json(files_df), "file_path") == ["cut", "rows"]


def test_infers_first_column_type_compatible_with_all_files(spark, lake):
    contents = {
        "a/t.csv": b"Count,flag,cost,none\n +1 ,TRUE,free,NA\n2,false,3,",
        "b/t.json": b'[{"count": 9223372036854775808, "flag": true, "at": {"x": 1}, "tags": [1]}]',
        "c/t.json": b"[",
    }
    report_df = store_typed_datasets(
        create_landing_files_df(spark, contents), lake, {"t": {"cost": "double"}}
    )
    assert collect_multiset(report_df.drop("dataset")) == Counter(
        [
            ("a/t.csv", "count", 2, "bigint", "double", 0),
            ("a/t.csv", "flag", 2, "boolean", "boolean", 0),
            ("a/t.csv", "cost", 2, "string", "double", 1),
            ("a/t.csv", "none", 0, None, "string", 0),
            ("b/t.json", "count", 1, "double", "double", 0),
            ("b/t.json", "flag", 1, "boolean", "boolean", 0),
            ("b/t.json", "at", 1, "nested", "nested", 0),
            ("b/t.json", "tags", 1, "nested", "nested", 0),
        ]
    )
    assert collect_multiset(
        lake.read(REFINED, get_typed_table_name("t")), "count", "flag", "cost", "at.x"
    ) == Counter(
        [(1.0, True, None, None), (2.0, False, 3.0, None), (2.0**63, True, None, "1")]
    )
    assert values(lake.read(QUARANTINE, "files/typed"), "file_path") == ["c/t.json"]
    with pytest.raises(DuplicateColumnError, match="d/t.csv"):
        store_typed_datasets(
            create_landing_files_df(spark, {"d/t.csv": b"a b,A_B"}), lake
        )


def test_flags_are_traced_to_source_files_and_records(spark, lake):
    labs_csv = b'patient_ref,test_name,test_value\n\n"P\n2",hba1c,8\nP1,HbA1c,99\n'
    variants_csv = b"patient_ref,read_depth,allele_frequency,clinical_significance\nP1,30,1.5,pathogenic"
    contents = {
        f"a/{LABS}.csv": labs_csv,
        f"b/{LABS}.csv": labs_csv,
        f"c/{LABS}.csv": labs_csv + b'"',
        f"a/{VARIANTS}.csv": variants_csv,
        f"a/{MEDICATIONS}.json": b'[{}, {"start_date": "2024-01-02", "end_date": "01/01/2024"}]',
    }
    columns = ["test_name", "critical_low", "critical_high"]
    limits_df = spark.createDataFrame([("hba1c", 2, 20)], columns)
    lineage_rows = trace_flags(
        store_lineage(create_landing_files_df(spark, contents), lake), limits_df
    ).collect()
    for row in lineage_rows:
        assert (
            row.sha256_checksum == hashlib.sha256(contents[row.file_path]).hexdigest()
        )
    flag_counts = Counter(
        (r.flag, r.patient_id, r.dataset, r.record_no, r.sole_source)
        for r in lineage_rows
    )
    assert flag_counts == {
        ("high_risk", "P1", LABS, 2, False): 2,
        ("critical_lab_value", "P1", LABS, 2, False): 2,
        ("high_risk", "P1", VARIANTS, 1, True): 1,
        ("genomics_inconsistency", "P1", VARIANTS, 1, True): 1,
        ("invalid_medication_dates", "unknown", MEDICATIONS, 2, True): 1,
    }


def test_persisted_extract_rejects_trial_secret(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="secret of its own"):
        publish_research_extract(spark, awkward_dir, str(tmp_path))


def test_erasure_processes_large_files_in_chunks(spark, tmp_path, monkeypatch):
    def make_csv(ids):
        return (
            "patient_id,note\r\n"
            + "".join(f'{patient_id},"a\nb"\r\n' for patient_id in ids)
        ).encode()

    def make_json_files(ids):
        ids_by_label = {f"row {patient_id}": patient_id for patient_id in ids}
        columns = {
            "note": dict(reversed(ids_by_label.items())),
            "none": {},
            "patientID": ids_by_label,
        }
        payloads = {
            "d.json": [{"patient_id": patient_id} for patient_id in ids],
            "e.json": columns,
        }
        return {
            name: json.dumps(payload).encode() for name, payload in payloads.items()
        }

    def spy_map_files(df, *args):
        deletion_counts.extend(len(row.numbers or ()) for row in df.collect())
        return map_files(df, *args)

    ids = [f"P{i}" for i in range(300)]
    deletion_counts = []
    erased_ids = {*ids[:60], *ids[::3]}
    remaining_ids = [patient_id for patient_id in ids if patient_id not in erased_ids]
    unaffected_csv = b"patient_id\n" + b"Q\n" * 300
    folder = write_files(
        tmp_path,
        {"a.csv": make_csv(ids), "b.csv": unaffected_csv} | make_json_files(ids),
    )
    pq.write_table(
        pa.table({"patient_ref": ids}), tmp_path / "c.parquet", row_group_size=25
    )
    session = spark.newSession()
    session.conf.set(PART_BYTES, 200)
    listing_df = list_files(session, folder)
    files_df = inspect_entries(listing_df).join(
        listing_df.select("file_path", "file_uri"), "file_path"
    )
    requests_df = session.createDataFrame(
        [(patient_id,) for patient_id in erased_ids], "patient_id string"
    )
    monkeypatch.setattr(erasure, "map_files", spy_map_files)
    erasure._delete_requested_records(files_df.checkpoint(), requests_df)

    assert (tmp_path / "a.csv").read_bytes() == make_csv(remaining_ids)
    assert (tmp_path / "b.csv").read_bytes() == unaffected_csv
    assert pq.read_table(tmp_path / "c.parquet") == pa.table(
        {"patient_ref": remaining_ids}
    )
    assert {
        name: (tmp_path / name).read_bytes() for name in make_json_files(ids)
    } == make_json_files(remaining_ids)
    assert 0 < max(deletion_counts) <= 50


def test_bulk_erasure_lookup_avoids_shuffling_unmatched_records(strained, tmp_path):
    ids = [*(f"P{i}" for i in range(5000)), " p0", None, "unknown"]
    pq.write_table(pa.table({"patient_ref": ids}), tmp_path / "a.parquet")
    listing_df = list_files(strained, str(tmp_path))
    files_df = inspect_entries(listing_df).join(
        listing_df.select("file_path", "file_uri"), "file_path"
    )
    request_rows = [
        (patient_id,) for patient_id in [*ids[::100], "absent", None, "unknown"]
    ]
    requests_df = strained.createDataFrame(request_rows, "patient_id string")
    matched_df = erasure._find_requested_records(files_df.checkpoint(), requests_df)

    assert count_shuffled_rows(matched_df) < 500
    assert [sorted(row.numbers) for row in matched_df.collect()] == [
        list(range(1, 5002, 100))
    ]
