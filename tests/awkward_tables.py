"""Generate a small dataset of mostly edge cases, with one hot key holding a third of all events.

All people, phone numbers and corrupt files here are synthetic.
"""

import codecs
import csv
import io
import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardlake import schemas

HOT_ID = "P000000007"
IDS = [f"P{number:09d}" for number in range(60)] + [
    "unknown",
    "",
    " P000000003 ",
    "p000000004",
]
NOTE_WITH_CRLF = "two\nlines\r\nor three"
LONG_NAME = "Abracadabra" * 4
GIVEN_NAMES = [
    "Ann",
    " ANN\t",
    "Anna",
    "Anne",
    "Bo",
    "B",
    "Zoë",
    "Zoe",
    "",
    "unknown",
    "\U0001d49cnn",
]
SURNAMES = ["Lee", "lee\xa0", "Leigh", "Li", "Lie", 'O"Neil, Jr']
SURNAMES += [LONG_NAME, LONG_NAME[2:], "UNKNOWN"]
BIRTH_DATES = [
    "1900-01-01",
    "01/01/1900",
    "1980-05-17",
    "1980-05-17T23:59:59",
    "1906-12-31",
]
BIRTH_DATES += [
    "1905-12-31",
    "2026-12-31",
    "2027-01-01",
    "1980-02-30",
    "17/05/1980",
    "",
]
INVALID_NUMBERS = [
    "pending",
    "",
    "NaN",
    "inf",
    "1e999",
    "7d",
    "7,2",
    "<0.5",
    "0x1p3",
    "\u0667",
]
EDGE_CASE_NUMBERS = [
    "7.0",
    "+7.1",
    ".5",
    "5.",
    "7.1E0",
    "\u20037.5\n",
    "-1",
    "9999",
    "0",
    "14",
    "3",
]
EDGE_CASE_DATES = [
    "2024-09-08",
    "2024-09-08 00:30:00",
    "2024-02-30",
    "2024-1-5",
    "2024-01-01T24:00:00",
]
EDGE_CASE_DATES += ["2024", "", "unknown", " 2024-09-05\t", "9999-12-31", "1899-12-30"]
LAB_TEST_NAMES = (
    ["hba1c"] * 6
    + ["creatinine"] * 4
    + [" HbA1c ", "CREATININE\t", "k/v ratio", "sodium"]
)
LAB_TEST_NAMES += ["007", "7", "a+b 50%", "", " ", "na=k: [x]*"]
DIAGNOSIS_CODES = [
    "E11.9",
    "e11.9",
    " E11 ",
    "E119",
    "E89.1",
    "D49.9",
    "D50",
    "O9A.1",
    "U07.1",
    "CAT",
    "C1",
]
DIAGNOSIS_CODES += ["A00", "B99.9", "I10", "I25.1", "", "unknown", "%", "E_1"]
SIGNIFICANCE = ["Pathogenic"] * 3 + [
    " likely PATHOGENIC\xa0",
    "likely_pathogenic",
    "Benign",
    "",
]
SIGNIFICANCE += ["Likely  Pathogenic", "likely benign", "pathogenic-ish 2nd"]

LOOKUPS = {
    schemas.LAB_LIMITS: (
        "test_name unit normal_low normal_high critical_low critical_high",
        [
            ("hba1c", "pct", 4.0, 5.6, 3.0, 14.0),
            ("creatinine", " MG/dL", 0.6, 1.2, 0.2, 12.0),
            ("sodium", "mmol/L", 5.0, 7.0, 1.0, 9.0),
            ("7", "x", 1.0, 2.0, 0.0, 8.0),
            ("never ordered", "x", 1.0, 2.0, 0.0, 3.0),
        ],
    ),
    schemas.CHAPTER_RANGES: (
        "code_range chapter_name",
        [
            ("E10-E14", "Nested"),
            ("E00-E89", "Endocrine"),
            ("C00-D49", "Growths"),
            ("D50-D89", "blood"),
            ("O00-O9A", "Birth"),
            ("A00-B99", "Fevers"),
            ("I00-I99", "Fevers"),
        ],
    ),
    schemas.CHAPTER_PREFIXES: (
        "line_no code_prefix chapter",
        [
            (10, "E11", "long"),
            (9, "E", "short"),
            (3, "I25.1", "whole"),
            (4, "I", "heart"),
        ]
        + [(5, "I", "again"), (6, "%", "sign"), (7, "unk", "filled"), (20, "", "rest")],
    ),
    schemas.CHAPTER_CODES: (
        "icd10_code chapter",
        [
            ("E11.9", "one"),
            ("E11.9", "one"),
            ("E11.9", "two"),
            ("I10", None),
            ("unknown", "fill"),
        ],
    ),
    schemas.GENES: (
        "gene full_name associated_cancers chromosome",
        [
            ("G1", "one", ["x", "y", "x"], "chr1"),
            ("G2", "two", [], "chr2"),
            ("G3", None, None, None),
            ("G4", "four", [None], "chr4"),
            ("G5", "five", ["X", None, "unknown"], "chr5"),
        ],
    ),
}


def write(output_dir: Path, size: int = 100, seed: int = 1) -> str:
    """Write all twelve tables. If ``size`` is 0, only the lookup tables have rows."""
    generator = _TableGenerator(seed)
    for name, weight in zip(schemas.CLINICAL_DATASETS, (1, 1, 8, 2, 2, 2)):
        pq.write_table(
            generator.table(name, size * weight), output_dir / f"{name}.parquet"
        )
    for name, (columns, rows) in LOOKUPS.items():
        pq.write_table(
            pa.table(dict(zip(columns.split(), zip(*rows)))),
            output_dir / f"{name}.parquet",
        )
    files = [
        {"file_path": path, "modified_at": generator.arrival(), "file_bytes": content}
        for path, content in (generator.landing() if size else {}).items()
    ]
    landing = pa.Table.from_pylist(files, to_arrow_schema(schemas.LANDING_FILE_SCHEMA))
    pq.write_table(landing, output_dir / f"{schemas.LANDING_FILES}.parquet")
    return str(output_dir)


def to_csv_bytes(table: pa.Table, **dialect: object) -> bytes:
    """Serialize a table to CSV."""
    buffer = io.StringIO(newline="")
    records = [table.column_names, *map(dict.values, table.to_pylist())]
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue().encode()


def to_quoted_csv_bytes(table: pa.Table) -> bytes:
    """Serialize a table to CSV with a UTF-8 BOM and all fields quoted."""
    return codecs.BOM_UTF8 + to_csv_bytes(table, quoting=csv.QUOTE_ALL)


def to_json_bytes(table: pa.Table, indent: int | None = None) -> bytes:
    """Serialize a table to a JSON array."""
    return json.dumps(table.to_pylist(), default=str, indent=indent).encode()


def to_parquet_bytes(table: pa.Table) -> bytes:
    """Serialize a table to Parquet."""
    buffer = io.BytesIO()
    pq.write_table(table, buffer)
    return buffer.getvalue()


class _TableGenerator(Random):
    def table(self, dataset: str, size: int) -> pa.Table:
        schema = to_arrow_schema(schemas.DATASET_SCHEMAS[dataset])
        rows = [self._struct(schema, dataset, size) for _ in range(size)]
        return pa.Table.from_pylist(rows + self.sample(rows, size // 8), schema)

    def arrival(self) -> datetime:
        return datetime(2023, 10, 1) + timedelta(
            days=self.choice([0, 92, 200, 458, 639, 731, 800])
        )

    def landing(self) -> dict[str, bytes]:
        files = {}
        for delivery in ("d0", "d1", "d 2"):
            alpha, beta, labs, variants, diagnoses, medications = (
                self.table(name, 25) for name in schemas.CLINICAL_DATASETS
            )
            if delivery == "d1":
                alpha = alpha.select(alpha.column_names[::-1]).drop_columns("sex")
                headers = [
                    name.replace("_", " ").title() for name in alpha.column_names
                ]
                alpha = alpha.rename_columns(headers)
                variants = variants.rename_columns({"consequence": "run_code"})
            beta = beta.rename_columns(
                {"patientid": "patientID", "birthdate": "birthDate"}
            )
            files |= {
                f"{delivery}/site_alpha_patients.csv": to_quoted_csv_bytes(alpha),
                f"{delivery}/site_beta_patients.json": to_json_bytes(beta, indent=1),
                f"{delivery}/site_gamma_lab_results.v2.csv": to_csv_bytes(labs),
                f"{delivery}/genomics_variants.parquet": to_parquet_bytes(variants),
                f"{delivery}/diagnoses_icd10.csv": to_csv_bytes(diagnoses),
                f"{delivery}/medications_log.json": to_json_bytes(medications),
            }
        variants = files["d0/genomics_variants.parquet"]
        labs = files["d0/site_gamma_lab_results.v2.csv"]
        limits = b'{"A b": {"unit": "u", "normal_low": 1}, "c": {}}'
        return files | {
            "again/site_gamma_lab_results.csv": labs,
            "again/medications_log.json": b"[]",
            "again/site_delta_patients.csv": b"patient_id,Sex,site\n\nP900,F,beta\nP901\nNA",
            "again/zeta_beta_patients.json": b'[{"patientID": 5, "name": {"Given": "Al"}}, {}]',
            "again/header_only.csv": b"a,b\r\n",
            "again/manifest.json": b'[{"sender": "x"}]',
            "again/census.CSV": b"a\n1\n",
            "again/readme": b"",
            "again/old/site_alpha_patients.csv": b"patient_id\nP000000999\n",
            "again/reference/lab_test_ranges.json": limits,
            "broken/reference/lab_test_ranges.json": b'{"cut": {"unit": ',
            "broken/site_alpha_patients.csv": b"patient_id,sex\nP998,F\nP997,M,surplus\n",
            "broken/site_gamma_lab_results.csv": labs + b"\xff\n",
            "broken/diagnoses_icd10.csv": b'patient_id,note\nP000000998,"never closed\n',
            "broken/site_beta_patients.json": b'[{"patientID": "P000000998"}, {"pat',
            "broken/medications_log.json": b'{"patient_id": "P000000998"}',
            "broken/genomics_variants.parquet": variants[:-20],
            "broken/genomics_variants.pages.parquet": variants[:4]
            + bytes(200)
            + variants[204:],
            "broken/nothing.csv": b"",
            "loose.csv": b"a\n1\n",
        }

    def _struct(
        self, fields: pa.Schema | pa.StructType, dataset: str, size: int
    ) -> dict:
        return {field.name: self._value(field, dataset, size) for field in fields}

    def _value(self, field: pa.Field, dataset: str, size: int) -> object:
        if field.name == "received_at":
            return self.arrival()
        if field.name == "record_id":
            return self.randrange(size * 2)
        if field.name == "patient_id" and dataset in schemas.EVENT_DATASETS:
            return self.choice(IDS + ["P000000011"] * 9)
        if self.random() < 0.05:
            return None
        if pa.types.is_struct(field.type):
            return self._struct(field.type, dataset, size)
        if (
            dataset == schemas.LABS
            and field.name == "patient_ref"
            and self.random() < 0.35
        ):
            return HOT_ID
        return self.choice(self._choices(field.name))

    def _choices(self, column: str) -> list:
        if column.startswith("patient"):
            return IDS
        if column in ("test_value", "reference_range_low", "reference_range_high"):
            return (
                INVALID_NUMBERS
                + EDGE_CASE_NUMBERS
                + [f"{self.gauss(6.5, 1.5):.1f}"] * 60
            )
        if column.endswith("_date"):
            timestamp = datetime(2024, 8, 20) + timedelta(
                hours=12 * self.randrange(120)
            )
            formats = ["%Y-%m-%d", "%m/%d/%Y", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S"]
            return EDGE_CASE_DATES + [timestamp.strftime(self.choice(formats))] * 60
        phones = [f"{self.randrange(90):03d}-555", f"({self.randrange(90):03d}) 555"]
        for column_names, choices in {
            "first_name given": GIVEN_NAMES,
            "last_name family": SURNAMES,
            "date_of_birth birthdate": BIRTH_DATES,
            "sex gender": ["F", "f", "female", " M", "male", "unknown", ""],
            "phone": phones + ["000-000", "none"],
            "test_name": LAB_TEST_NAMES,
            "unit": ["pct", "PCT ", "mg/dl", "Unknown", ""],
            "note": ["", "unknown", 'said "no", twice', NOTE_WITH_CRLF, "C:\\", "N/A"],
            "gene": ["G1", "G1", "g1", "G2", "G3", "G4", "G5", "G6", "unknown", ""],
            "locus": [5, 6, 7, -10],
            "allele_frequency": [
                0.2,
                0.21,
                1.0,
                1.5,
                0.0,
                -0.1,
                float("nan"),
                0.5,
                self.random(),
            ],
            "read_depth": [10, 11, 0, -1, 30, 30, 30, 250, 250],
            "clinical_significance": SIGNIFICANCE,
            "icd10_code": DIAGNOSIS_CODES,
            "medication_name": ["Alphazol", " alphazol", "betanil", ""],
        }.items():
            if column in column_names.split():
                return choices
        return ["a", "A", "b", "", "unknown"]
