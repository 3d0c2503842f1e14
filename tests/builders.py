"""Builders for small test tables. All sequences, people and ids are synthetic."""

import gzip
import random
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from exospark import schemas
from exospark.operators.genotypes import Cohort, GenotypeSet
from exospark.operators.samples import Person
from exospark.runtime import create_local_table

ADAPTER = "AGATCGGAAGAGCACACGTCTGAACTCCAGTCA"


def table(spark: SparkSession, schema: str, records: list[dict]) -> DataFrame:
    """Build a DataFrame from dicts, filling missing columns with null."""
    names = StructType.fromDDL(schema).names
    return create_local_table(
        spark, ([record.get(name) for name in names] for record in records), schema
    )


def random_dna(rng: random.Random, length: int) -> str:
    return "".join(rng.choices("ACGT", k=length))


def reverse_complement(bases: str) -> str:
    return bases.translate(str.maketrans("ACGT", "TGCA"))[::-1]


def mutate(bases: str, *positions: int) -> str:
    """Return ``bases`` with a substitution at each of the given positions."""
    return "".join(
        "CGTAA"["ACGTN".index(base)] if i in positions else base
        for i, base in enumerate(bases)
    )


def encode_qualities(*scores: int) -> str:
    return "".join(chr(33 + score) for score in scores)


def genome(spark: SparkSession, width: int = 250, **contigs: str) -> DataFrame:
    tiles = [
        (name, i, bases[i : i + width])
        for name, bases in contigs.items()
        for i in range(0, len(bases), width)
    ]
    return create_local_table(spark, tiles, schemas.GENOME_TILES)


def pairs(spark: SparkSession, **mates: tuple[str, str]) -> DataFrame:
    """Build read pairs for sample S1 with base quality 37 from mate sequences keyed by read name."""
    records = [
        ("S1", name, seq1, "F" * len(seq1), seq2, "F" * len(seq2))
        for name, (seq1, seq2) in mates.items()
    ]
    return create_local_table(spark, records, schemas.PAIRS)


def read(name: str, pos: int | None, seq: str, **columns) -> dict:
    """Build an ungapped chr1 alignment for sample S1 with base quality 30. ``columns`` overrides the defaults."""
    defaults = {
        "sample_id": "S1",
        "mate": 1,
        "flag": 0,
        "contig": "chr1",
        "mapq": 60,
        "tlen": 0,
    }
    return (
        defaults
        | {
            "read_name": name,
            "pos": pos,
            "seq": seq,
            "cigar": f"{len(seq)}M",
            "qual": "?" * len(seq),
        }
        | columns
    )


def make_alignments(spark: SparkSession, reads: list[dict]) -> DataFrame:
    return table(spark, schemas.ALIGNMENTS, reads)


def make_call(
    sample_id: str, pos: int, alt: str = "G", gt: str = "0/1", day: int = 1, **columns
) -> dict:
    """Build a chr1 variant call with ref A that passes all filters. ``columns`` overrides the defaults."""
    called_at = datetime(2024, 3, day, tzinfo=UTC)
    record = {
        "sample_id": sample_id,
        "contig": "chr1",
        "pos": pos,
        "ref": "A",
        "alt": alt,
        "gt": gt,
        "qual": 50.0,
    }
    return record | {"called_at": called_at} | columns


def make_calls(spark: SparkSession, records: list[dict]) -> DataFrame:
    return table(spark, schemas.SAMPLE_CALLS, records)


def cohort(spark: SparkSession, samples: str, *records: dict) -> Cohort:
    """Build a cohort from space-separated sample ids and records with space-separated ``genotypes``."""
    sites = [
        {"contig": "chr1", "pos": pos, "ref": "A", "alt": "G", "format": "GT"}
        | record
        | {"genotypes": record["genotypes"].replace(" ", "\t")}
        for pos, record in enumerate(records, 1)
    ]
    return Cohort(
        table(spark, f"{schemas.SITES}, format string, genotypes string", sites),
        tuple(samples.split()),
    )


def make_genotype_set(
    spark: SparkSession, variants: list[str | dict], people: list[Person] | None = None
) -> GenotypeSet:
    """Build a genotype set from dosage strings or column dicts, defaulting to positions 1, 2, ... on chr1."""
    records = [
        {"contig": "chr1", "pos": pos, "ref": "A", "alt": "G"}
        | ({"dosages": spec} if isinstance(spec, str) else spec)
        for pos, spec in enumerate(variants, 1)
    ]
    people = people or [Person(f"P{i:03d}") for i in range(len(records[0]["dosages"]))]
    schema = "contig string, pos bigint, snpid string, ref string, alt string, dosages string"
    return GenotypeSet(table(spark, schema, records), tuple(people))


def make_linked_dosages(
    rng: random.Random, n_variants: int, n_samples: int, resample_rate: float
) -> list[str]:
    """Simulate linkage disequilibrium: each variant copies the previous one's dosages for most samples."""
    rows = ["".join(rng.choices("012", k=n_samples))]
    while len(rows) < n_variants:
        rate = rng.choice([0, resample_rate, resample_rate, 3 * resample_rate])
        rows.append(
            "".join(
                rng.choice("001122.") if rng.random() < rate else dosage
                for dosage in rows[-1]
            )
        )
    return rows


def block_gzip(content: bytes, block_size: int, level: int = 6) -> bytes:
    """Compress ``content`` according to the block-gzip (BGZF) specification."""
    blocks = []
    for chunk in [
        *(
            content[start : start + block_size]
            for start in range(0, len(content), block_size)
        ),
        b"",
    ]:
        body = gzip.compress(chunk, level)[10:]
        blocks.append(
            b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x06\0BC\x02\0"
            + (len(body) + 17).to_bytes(2, "little")
            + body
        )
    return b"".join(blocks)
