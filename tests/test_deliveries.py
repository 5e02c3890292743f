"""Tests for file ingestion jobs, using a plain Python reader as a reference."""

import json
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.awkward_tables import to_parquet_bytes
from tests.plain_reader import read_dataset_rows, read_top_level_files
from tests.support import collect_multiset, values, write_files
from wardlake import schemas
from wardlake.jobs import incremental, streams
from wardlake.operators.cleaning import prepare_events
from wardlake.operators.labs import readings
from wardlake.plans.file_ingest import IncrementalFileLoader, FullRefreshFileLoader
from wardlake.scaling.settings import PART_BYTES
from wardlake.sources.decoding import ROWS_PER_CHUNK
from wardlake.sources.deliveries import load_deliveries
from wardlake.sources.folder import load_folder
from wardlake.sources.lookups import parse_lab_limits


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def create_landing_files_df(spark, contents):
    rows = [(path, datetime(2024, 1, 1), content) for path, content in contents.items()]
    return spark.createDataFrame(rows, schemas.LANDING_FILE_SCHEMA)


def test_incremental_ingest_deduplicates_files_by_content(spark, data_dir):
    def get_run_number(file):
        return 1 if file.modified_at < datetime(2025, 1, 1) else 2

    seen, expected = set(), []
    for file in filter(lambda file: file.format, read_top_level_files(data_dir)):
        dedup_key = (file.dataset, file.format, file.checksum)
        status = (
            "resent" if file.status == "loaded" and dedup_key in seen else file.status
        )
        rows_added = file.row_count if status == "loaded" else 0
        expected.append(
            (file.path, file.dataset, get_run_number(file), status, rows_added)
        )
        seen.add(dedup_key)
    assert collect_multiset(
        incremental.incremental_file_ingest(spark, data_dir)
    ) == Counter(expected)


def test_streamed_lab_files_are_stored_exactly_once(spark, data_dir):
    stored_df = streams.stream_lab_files(spark, data_dir)
    columns = (
        "file_path record_id patient_ref test_name test_value collection_date".split()
    )
    rows = [
        [row.get(name) for name in columns]
        for row in read_dataset_rows(data_dir, schemas.LABS)
    ]
    expected_df = readings(prepare_events(spark.createDataFrame(rows, columns)))
    assert collect_multiset(stored_df) == collect_multiset(
        expected_df, *stored_df.columns
    )


def test_loads_valid_edge_case_files(spark):
    long_field = "x" * 300_000
    contents = {
        "d/wide.csv": f'\n\nA.b, error \r\n"{long_field}","NA"\n\n"a\\",b\\\n"1\r\n""2"""'.encode(),
        "d/wide.json": b'[{"A.B": 1.5, "deep": {"In": {"x": true}}, "error": "\\ud800 \\u00e9"}]',
        "d/blank.json": b"[{}, {}]",
    }
    tables = load_deliveries(create_landing_files_df(spark, contents)).tables
    assert tables["blank"].count() == 2
    assert tables["wide"].columns == ["a.b", "deep", "error"]
    assert collect_multiset(tables["wide"]) == Counter(
        [
            (long_field, None, None),
            ("a\\", None, "b\\"),
            ('1\r\n"2"', None, None),
            ("1.5", (("true",),), "? é"),
        ]
    )


def test_casts_parquet_columns_to_schema_types(spark):
    timestamp = datetime(2024, 1, 1, 12, 0, 0, 5)
    typed_columns = {
        "Patient Ref": pa.array(["P1"]).dictionary_encode(),
        "allele_frequency": pa.array([float("inf")], pa.float32()),
        "read_depth": [30.0],
        "received_at": pa.array([timestamp], pa.timestamp("ns", "Asia/Tokyo")),
        "blob": [b"\xff"],
    }
    mistyped_columns = {
        "patient_ref": [2],
        "allele_frequency": ["7d"],
        "received_at": ["01/02/2024"],
    }
    contents = {
        f"{delivery}/{schemas.VARIANTS}.parquet": to_parquet_bytes(pa.table(columns))
        for delivery, columns in enumerate([typed_columns, mistyped_columns, {}])
    }
    variants = load_deliveries(create_landing_files_df(spark, contents)).tables[
        schemas.VARIANTS
    ]
    assert collect_multiset(variants.drop("blob")) == Counter(
        [("P1", float("inf"), 30, timestamp), ("2", None, None, datetime(2024, 1, 2))]
    )


def test_chunked_file_is_accepted_or_rejected_atomically(spark):
    row_count = 2 * ROWS_PER_CHUNK + 5
    valid_csv = "\n".join(["n", *map(str, range(row_count))]).encode()
    contents = {
        "good/long.csv": valid_csv,
        "bad/long.csv": valid_csv + b"\none,too many",
    }
    df = load_deliveries(create_landing_files_df(spark, contents)).tables["long"]
    assert sorted(map(int, values(df, "n"))) == list(range(row_count))


def test_supports_arbitrary_dataset_and_column_names(spark, lake):
    datasets = ["", "é *[x]" * 60, "Labs", "labs"]
    loader = IncrementalFileLoader(lake, "loaded")
    loader.run(
        create_landing_files_df(
            spark, {f"d/{name}.csv": b",`x`;{y} =,A,a\n1,2,,4" for name in datasets}
        )
    )
    for name in datasets:
        assert [row.asDict() for row in loader.table(name).collect()] == [
            {"_source_file": f"d/{name}.csv", "": "1", "`x`;{y}_=": "2", "a": "4"}
        ]


def test_json_must_be_one_array_of_objects(spark):
    # Synthetic, deliberately malformed documents.
    documents = [
        b"[1]",
        b"[null]",
        b"[{}][{}]",
        b'{"a": 1}\n{"a": 2}',
        b"[{},]",
        b"[" * 200_000,
    ]
    documents += ['[{"a": 1}]'.encode("utf-16"), b" "]
    result = load_deliveries(
        create_landing_files_df(
            spark, {f"d/{i}.json": doc for i, doc in enumerate(documents)}
        )
    )
    assert values(result.report, "status") == ["unreadable"] * len(documents)
    assert result.tables == {}


def test_lab_limits_must_be_an_object_of_objects(spark):
    valid_doc = (
        b'{"hba1c": {"normal_low": 4, "normal_high": 5.6e0, "unit": null, "note": [1]}}'
    )
    # Synthetic, deliberately malformed documents.
    invalid_docs = [
        b"[" + valid_doc + b"]",
        b'{"hba1c": 4}',
        valid_doc[:-1],
        valid_doc.replace(b"hb", b"\xff"),
        b"",
    ]
    invalid_docs += [valid_doc + b" trailing", valid_doc + valid_doc]
    files = create_landing_files_df(
        spark, {"good": valid_doc} | {str(i): doc for i, doc in enumerate(invalid_docs)}
    )
    assert collect_multiset(parse_lab_limits(files)) == Counter(
        [("good", "hba1c", None, 4.0, 5.6, None, None)]
    )


def test_folder_and_delivery_readers_parse_irregular_csv_identically(spark, tmp_path):
    cases = {
        b'a,b\n"Bob" ,Ray\n"x"y"z,"1\n2"3\n': [("Bob ", "Ray"), ('xy"z', "1\n23")],
        b"a,b\nbare\rreturn,2\n": [("bare\rreturn", "2")],
        b'a,b\r\n"one\r\ntwo",2\r\n': [("one\r\ntwo", "2")],
        b'a,b\r\n"one\ntwo",2\r\n': [("one\ntwo", "2")],
        b'a,b\n1,2\r\n"3\n",4\n': [("1", "2"), ("3\n", "4")],
        b'\xef\xbb\xbfa,b\r\n\r\n5"4,"x ""y"""\r\na,b\r\n#\\': [
            ('5"4', 'x "y"'),
            ("a", "b"),
            ("#\\", None),
        ],
        b'a,b\n \n""\n': [(" ", None), (None, None)],
    }
    contents = {f"case_{i}.csv": content for i, content in enumerate(cases)}
    contents["open.csv"] = b'a,b\n"Bob" ,"never closed\n'
    folder = write_files(tmp_path, contents)
    landing_df = create_landing_files_df(spark, contents)
    for result in (load_folder(spark, folder), load_deliveries(landing_df)):
        assert {name: collect_multiset(df) for name, df in result.tables.items()} == {
            f"case_{i}": Counter(rows) for i, rows in enumerate(cases.values())
        }


def test_irregular_csv_is_read_in_parallel(spark, tmp_path):
    # Synthetic malformed records.
    block = '"Zoë" ,1\n\nbare\rreturn,2\r\n"one\r\nx,y\n",3\n \n\ufeffmark,4\n'
    rows = [("Zoë ", "1"), ("bare\rreturn", "2"), ("one\r\nx,y\n", "3"), (" ", None)]
    rows += [("\ufeffmark", "4")]
    folder = write_files(
        tmp_path, {"t.csv": f"\ufeff\na,b\n{block * 40}last,5".encode()}
    )
    session = spark.newSession()
    for split_bytes in (1, 100):
        session.conf.set(PART_BYTES, split_bytes)
        df = load_folder(session, folder).tables["t"]
        assert collect_multiset(df, "a", "b") == Counter([*rows * 40, ("last", "5")])
        assert len(collect_multiset(df.select(spark_partition_id().alias("task")))) > 4


def test_split_json_read_matches_whole_file_read(spark, tmp_path):
    columns = {
        "Id": {f"é{i}": i for i in range(60)},
        "none": {},
        "a.b": {f"é{i}": ['"},', 1.5e-7, None, [1]][i % 4] for i in range(70, 0, -3)},
        "at": {"é1": None, "é2": {"Ward": "x" * 50}, "é3": {"bed": {"no": 2}}},
        "id ": {"é5": "second", "new": "only"},
    }
    payload = (
        json.dumps(columns, ensure_ascii=False)
        .replace('"é59": 59', '"é0": null')
        .encode()
    )
    # The corrupt documents are synthetic test data.
    contents = {
        "t.json": b"\xef\xbb\xbf" + payload,
        "cut.json": payload[:-1],
        "more.json": payload + b"1",
    }
    contents["rows.json"] = json.dumps(
        [{"at": value} for value in columns["at"].values()]
    ).encode()
    folder = write_files(tmp_path, contents)
    session = spark.newSession()
    session.conf.set(PART_BYTES, 40)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    unsplit_result = load_folder(spark, folder)
    split_result = load_folder(session, folder)

    metadata = [
        sorted(result.files.drop("spans").toJSON().collect())
        for result in (unsplit_result, split_result)
    ]
    assert metadata[0] == metadata[1] and set(split_result.tables) == {"t", "rows"}
    rows = [
        sorted(result.tables["t"].toJSON().collect())
        for result in (unsplit_result, split_result)
    ]
    assert rows[0] == rows[1] and len(rows[0]) == 64
    assert (
        len(
            collect_multiset(
                split_result.tables["t"].select(spark_partition_id().alias("task"))
            )
        )
        > 4
    )


def test_full_refresh_loads_repaired_file_and_overwrites_tables(spark, lake):
    loader = FullRefreshFileLoader(lake, "loaded")
    loader.run(
        create_landing_files_df(
            spark, {"a/t.csv": b'x\n"1', "b/t.csv": b"x\n2", "c/t.csv": b"x\n3"}
        )
    )
    loader.run(
        create_landing_files_df(spark, {"a/t.csv": b'x\n"1"', "b/t.csv": b"x\n2"})
    )
    assert values(loader.ledger(), "status") == ["loaded", "loaded"]
    assert values(loader.table("t"), "x") == ["1", "2"]


def test_loading_many_datasets_runs_few_spark_jobs(spark, lake):
    files = create_landing_files_df(
        spark, {f"d/labs_{day}.csv": b"x%d\n1" % day for day in range(1000)}
    )
    sc = spark.sparkContext
    loader = FullRefreshFileLoader(lake, "loaded")
    sc.setLocalProperty("spark.jobGroup.id", "many datasets")
    loader.run(files)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("many datasets")) < 30
    assert collect_multiset(loader.table("labs_7"), "x7") == {("1",): 1}
