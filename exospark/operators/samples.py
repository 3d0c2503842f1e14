"""Sample sheets: manually maintained lists and phenotypes joined to the genotyped samples.

Genotype rows hold one entry per sample, so the sample sheet is the only table that jobs keep in driver memory. Its
size is checked against ``MAX_PEOPLE`` wherever it is collected.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from exospark.functions.expressions import with_sql_columns, aggregate_by, text
from exospark.runtime import collect_bounded, create_local_table

MAX_PEOPLE = 1_000_000

SAMPLE_SHEET_SCHEMA = """
    sample_id string, on_keep boolean, on_remove boolean, phenotyped boolean, sex int, severity int,
    pheno_sex int, age double"""

MALE, FEMALE, UNKNOWN_SEX = 1, 2, 0


class Person(NamedTuple):
    """One row of the sample sheet. ``sex`` is from the sex list and ``pheno_sex`` from the phenotype file.

    ``phenotypes`` maps each lowercased column name of the sample's phenotype record to its value as a string.
    """

    sample_id: str
    on_keep: bool = True
    on_remove: bool = False
    phenotyped: bool = True
    sex: int = UNKNOWN_SEX
    severity: int | None = None
    pheno_sex: int | None = None
    age: float | None = None
    phenotypes: Mapping[str, str | None] | None = None


def sample_ids(df: DataFrame) -> list[str]:
    """Collect the distinct sample ids, sorted in code-point order."""
    return sorted(
        row.sample_id
        for row in collect_bounded(
            df.select("sample_id").distinct(), MAX_PEOPLE, "samples"
        )
    )


def sample_array(samples: Sequence[str]) -> str:
    """Build a SQL expression for a constant array of sample ids."""
    return (
        f"split({text(chr(9).join(samples))}, '\t')"
        if samples
        else "CAST(array() AS array<string>)"
    )


def replicate_per_sample(df: DataFrame, samples: Sequence[str]) -> DataFrame:
    """Replicate every row once per sample, so reports can include samples with no matching data."""
    return df.selectExpr("*", f"explode({sample_array(samples)}) AS sample_id")


def _resolve_sample_ids(lines: DataFrame) -> DataFrame:
    return with_sql_columns(lines.where("fid = iid"), sample_id="iid")


def get_latest_phenotypes(phenotypes: DataFrame, trait: str = "severity") -> DataFrame:
    """Return each sample's last phenotype record, with the ordinal ``trait`` as severity and unknown codes as null.

    The sex and age columns are optional. The ``phenotypes`` map holds the record's raw values.
    """
    columns = [
        name.lower()
        for name in phenotypes.columns
        if name.lower() not in ("line_no", "fid", "iid")
    ]
    sex, age = (
        name if name in columns else f"{dtype}(NULL)"
        for name, dtype in (("sex", "int"), ("age", "double"))
    )
    map_entries = ", ".join(f"{text(name)}, string(`{name}`)" for name in columns)
    record_expr = f"struct(`{trait}` AS trait, {sex} AS sex, {age} AS age, map({map_entries}) AS phenotypes)"
    latest = aggregate_by(
        _resolve_sample_ids(phenotypes),
        ["sample_id"],
        line=f"max_by({record_expr}, line_no)",
    )
    return latest.selectExpr(
        "sample_id",
        "true AS phenotyped",
        "IF(line.trait >= 1, line.trait, NULL) AS severity",
        f"IF(line.sex IN ({MALE}, {FEMALE}), line.sex, NULL) AS pheno_sex",
        "IF(line.age >= 0 AND NOT isnan(line.age), line.age, NULL) AS age",
        "line.phenotypes",
    )


def list_membership(sample_lists: DataFrame) -> DataFrame:
    """Return on_keep, on_remove and sex (from the last sex list entry) for each sample on any list."""
    return aggregate_by(
        _resolve_sample_ids(sample_lists),
        ["sample_id"],
        on_keep="bool_or(list_name = 'keep')",
        on_remove="bool_or(list_name = 'remove')",
        sex="max_by(sex, line_no) FILTER (WHERE list_name = 'sex')",
    )


def sample_sheet(
    samples: DataFrame,
    sample_lists: DataFrame,
    phenotypes: DataFrame,
    trait: str = "severity",
    whole_lines: bool = False,
) -> DataFrame:
    """Build one ``SAMPLE_SHEET_SCHEMA`` row per genotyped sample; ``whole_lines`` adds the full ``phenotypes`` map.

    A record matches a sample only if both its fid and iid equal the sample id exactly; unmatched records are ignored.
    If a file has duplicate records for a sample, the last one is used.
    """
    sheet = (
        samples.select("sample_id")
        .join(list_membership(sample_lists), "sample_id", "left")
        .join(get_latest_phenotypes(phenotypes, trait), "sample_id", "left")
    )
    return sheet.selectExpr(
        "sample_id",
        *(
            f"nvl({flag}, false) AS {flag}"
            for flag in ("on_keep", "on_remove", "phenotyped")
        ),
        f"IF(sex IN ({MALE}, {FEMALE}), sex, {UNKNOWN_SEX}) AS sex",
        "severity",
        "pheno_sex",
        "age",
        *["phenotypes"] * whole_lines,
    )


def collect_people(sheet: DataFrame) -> tuple[Person, ...]:
    """Collect the sample sheet as ``Person`` records, sorted by sample id in code-point order."""
    rows = collect_bounded(sheet, MAX_PEOPLE, "people")
    return tuple(
        sorted(
            (Person(**row.asDict()) for row in rows),
            key=lambda person: person.sample_id,
        )
    )


def to_sample_sheet(spark: SparkSession, people: Sequence[Person]) -> DataFrame:
    """Convert ``Person`` records to a sample sheet DataFrame."""
    return create_local_table(
        spark, (person[:-1] for person in people), SAMPLE_SHEET_SCHEMA
    )
